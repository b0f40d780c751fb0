"""Incremental secret scanning over every version of every file.

Each distinct text is a blob, identified by its SHA-256. The ledger is an append-only Parquet table
that records which rule versions each blob has been scanned with and where they matched; it stores
no text. A scan reads one copy of each blob with pending rules, applies only those rules, and then
joins the ledger's findings back to every path and version that contains the blob.

Each ledger row is self-contained, so scans are idempotent. An interrupted, repeated or concurrent
scan can at worst process a blob twice, which does not change the result.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staycast.llm.columns import restore_columns, stash_columns
from staycast.llm.secret_rules import RULES, Rule
from staycast.operators.lookup import apply_join_hint, lookup_join
from staycast.session import checkpointed
from staycast.sources import files

_LEDGER_SCHEMA = "blob binary, rules array<bigint>, findings array<struct<rule:bigint,start:bigint,end:bigint>>"


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read one ``(blob, rules, findings)`` row per blob and scan, or none if no ledger exists yet."""
    if not files.is_folder(spark, ledger_path):
        return spark.range(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{_LEDGER_SCHEMA}>>"))
        )
    return spark.read.schema(_LEDGER_SCHEMA).parquet(ledger_path)


def _blob_hash(text: str) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _versions(rules: Sequence[Rule]) -> Column:
    return F.array(*(F.lit(rule.version) for rule in rules)).cast("array<bigint>")


def _assign_pending_rules(
    manifest: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Assign each blob's pending ``rules`` to one of its locations, and none to the others."""
    locations = manifest.select("blob", F.xxhash64("place").alias("holder"))
    applied_rules = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    pending_rules = F.array_except(_versions(rules), F.coalesce("seen", F.array()))
    scan_targets = (
        locations.groupBy("blob")
        .agg(F.min("holder").alias("holder"))
        .join(applied_rules, "blob", "left")
        .select("blob", "holder", pending_rules.alias("rules"))
    )
    assignments = locations.distinct().join(scan_targets, ["blob", "holder"], "left")
    return assignments.withColumn("rules", F.coalesce("rules", F.array()))


def _get_pending_texts(
    hashed_texts: DataFrame, assignments: DataFrame
) -> DataFrame | None:
    """Return the texts to scan with their pending ``rules``, or None if the ledger is up to date.

    Most locations have the same assignment: every rule in an initial scan, none in an incremental
    one, and the new rule after a rule change. Only the exceptions are joined, so no text is
    shuffled as long as they are small enough to broadcast.
    """
    most_common = assignments.groupBy("rules").count().orderBy(F.desc("count")).take(2)
    if not any(row.rules for row in most_common):
        return None
    default_rules = F.lit(most_common[0].rules).cast("array<bigint>")
    exceptions = apply_join_hint(assignments.filter(F.col("rules") != default_rules))
    return (
        hashed_texts.select("blob", F.xxhash64("place").alias("holder"), "text")
        .join(exceptions, ["blob", "holder"], "left")
        .withColumn("rules", F.coalesce("rules", default_rules))
        .filter(F.size("rules") > 0)
    )


def _match_segments(rule: Rule) -> Column:
    """Return the length, preceding gap length and validity of each match of a pending rule."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, rule.secret_group).alias("secret"),
    )

    def measure_segment(segment: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rule.version).cast("bigint").alias("rule"),
            index.alias("number"),
            F.length(segment["gap"]).alias("gap"),
            F.length(segment["match"]).alias("length"),
            (F.length(segment["secret"]) >= rule.min_length).alias("counts"),
        )

    passes_prefilter = (
        reduce(or_, map(text.contains, rule.cues)) if rule.cues else F.lit(True)
    )
    has_match = (
        F.array_contains("rules", rule.version)
        & passes_prefilter
        & text.rlike(rule.pattern)
    )
    return F.when(has_match, F.transform(segments, measure_segment)).otherwise(
        F.array()
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Scan blobs. Spark does not expose match offsets, so derive them from a running sum of lengths."""
    segments = (
        blobs.select(
            "blob", "rules", F.concat(*map(_match_segments, rules)).alias("stretches")
        )
        .select("blob", "rules", F.inline_outer("stretches"))
        .distinct()
    )
    cumulative_window = Window.partitionBy("blob", "rule").orderBy("number")
    with_offsets = segments.repartition("blob").withColumn(
        "end", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
    )
    finding = F.struct("rule", (F.col("end") - F.col("length")).alias("start"), "end")
    findings = F.collect_list(F.when(F.col("counts"), finding))
    return with_offsets.groupBy("blob", "rules").agg(findings.alias("findings"))


def _get_secret_spans(ledger: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the sorted spans for each blob with findings from the current rules."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))

    def to_span(finding: Column) -> Column:
        kind = F.element_at(kinds, finding["listed"].cast("int"))
        return F.struct(
            kind.alias("kind"),
            *(finding[field].alias(field) for field in ("start", "end")),
        )

    return (
        ledger.select("blob", F.inline("findings"))
        .withColumn("listed", F.array_position(_versions(rules), F.col("rule")))
        .filter(F.col("listed") > 0)
        .groupBy("blob")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "listed", "end"))).alias(
                "found"
            )
        )
        .select("blob", F.transform("found", to_span).alias("spans"))
    )


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    *,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Update the ledger and return ``(*keys, blob, spans)`` for every file version.

    ``keys`` identify a file version, such as path and commit. ``blob`` is the text's SHA-256 in
    hex. A span is ``(kind, start, end)`` in zero-based code points, with an exclusive end. Spans are
    sorted by start, then by the order of ``rules``; spans from different rules may overlap.

    Null text is treated as empty and has no spans. Texts are never truncated. Duplicate rows and
    rows with null keys each get a result. Other columns are ignored, and empty input produces
    no rows.
    """
    if not rules:
        raise ValueError("a secret scan needs at least one rule")
    spark = file_versions.sparkSession
    hashed_texts = file_versions.select(
        F.struct(*keys).alias("place"),
        _blob_hash(text).alias("blob"),
        F.coalesce(text, F.lit("")).alias("text"),
    )
    manifest = checkpointed(hashed_texts.drop("text"))
    assignments = checkpointed(
        _assign_pending_rules(manifest, read_ledger(spark, ledger_path), rules)
    )
    if (pending_texts := _get_pending_texts(hashed_texts, assignments)) is not None:
        _scan_blobs(pending_texts, rules).write.mode("append").parquet(ledger_path)

    secret_spans = checkpointed(
        _get_secret_spans(read_ledger(spark, ledger_path), rules)
    )
    output_columns = {
        "blob": F.lower(F.hex("blob")),
        "spans": F.coalesce("spans", F.array()),
    }
    joined = lookup_join(manifest, secret_spans, "blob", "left")
    return joined.withColumns(output_columns).select("place.*", "blob", "spans")


def drop_leaking(
    docs: DataFrame,
    ledger_path: str,
    rules: Sequence[Rule] = RULES,
    *,
    keys: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Drop rows in which ``scan_secrets`` finds a secret, and return the rest unchanged.

    Rows are matched by blob, so a clean row is kept even if a row with a secret has the same key.
    """
    scanned = scan_secrets(docs, ledger_path, rules, keys=keys, text=text)
    # Include the location in the join key to avoid skew from heavily duplicated blobs.
    flagged = scanned.filter(F.size("spans") > 0).select(
        F.struct(*keys), F.unhex("blob")
    )
    flagged = checkpointed(flagged.toDF("place", "blob").distinct())
    keyed_docs = stash_columns(docs, place=F.struct(*keys), blob=_blob_hash(text))
    return restore_columns(
        keyed_docs.join(apply_join_hint(flagged), flagged.columns, "left_anti")
    )
