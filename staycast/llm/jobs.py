"""Corpus jobs. Each applies one operator to a table in a data folder and summarises the result."""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staycast.llm import (
    chat,
    embedding_duplicates,
    licenses,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    secret_ledger,
    tokens,
)
from staycast.llm.language import LanguageIdentifier
from staycast.llm.license_templates import MENTIONS
from staycast.llm.secret_rules import GENERIC_RULES
from staycast.llm.toxicity import ToxicityScorer
from staycast.session import checkpointed, resolve_output_folder
from staycast.sources.store import Versions

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
DUPLICATE_COSINE = 0.93
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the licences that it declares.

    The ``base`` columns, ``first_word`` and ``last_word`` cover only the three ``MENTIONS``.
    ``score`` is the best match score, or 0 if nothing matches.
    """

    def format_labels(matches: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches}.label")), ",")

    scanned = licenses.scan_licenses(read(spark, data_dir, "documents"))
    mentions = F.filter("matches", lambda match: match.template < len(MENTIONS))
    return scanned.withColumn("base", mentions).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _load_or_fit[M: (LanguageIdentifier, ToxicityScorer)](
    spark: SparkSession, folder: str | None, model_cls: type[M], fit: Callable[[], M]
) -> M:
    if folder and Versions(spark, folder).latest():
        return model_cls.load(spark, folder)
    fitted = fit()
    if folder:
        fitted.save(spark, folder)
    return fitted


def language_id(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Predict every document's language with a model fitted on the training split.

    The fitted model is saved to the folder ``model``. If that folder already contains a model, it
    is loaded instead and the ``lang`` column is not required.
    """
    docs = read(spark, data_dir, "documents")
    identifier = _load_or_fit(
        spark,
        model,
        LanguageIdentifier,
        lambda: LanguageIdentifier.fit(docs.filter(~is_held_out())),
    )
    return identifier.identify(docs).select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Score every document's toxicity with a model fitted on the training split's labels.

    The fitted model is saved to the folder ``model``. If that folder already contains a model, it
    is loaded instead and the ``labels`` table is not required.
    """
    docs = read(spark, data_dir, "documents")

    def fit() -> ToxicityScorer:
        return ToxicityScorer.fit(
            docs, read(spark, data_dir, "labels").filter(~is_held_out())
        )

    scored = _load_or_fit(spark, model, ToxicityScorer, fit).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into checksummed pieces. The folder defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    pieces = tokens.tokenize_into_pieces(
        docs, path, max_tokens=SEQUENCE_TOKENS, by_word=True
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the tokenized pieces of all documents into sequences of 2,048 tokens."""
    docs = read(spark, data_dir, "documents")
    pieces = tokenize_documents(docs, tokenizer_dir).drop("token_ids")
    return packing.pack(pieces, docs.count(), capacity=SEQUENCE_TOKENS)


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings (cosine similarity of at least 0.93) within each label."""
    embeddings = read(spark, data_dir, "embeddings")
    return embedding_duplicates.group_similar_vectors(embeddings, DUPLICATE_COSINE)


def chat_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as text segments, with assistant responses marked for training."""
    return chat.format_turns(read(spark, data_dir, "conversations"))


def neighbour_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return neighbours.nearest_neighbours(queries, embeddings, NUM_NEIGHBOURS)


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those that share 75% of five-word shingles."""
    return near_duplicates.group_near_duplicates(
        read(spark, data_dir, "documents")
    ).drop("n_rows")


def fit_source_mix(docs: DataFrame) -> tuple[mixing.Mixture, DataFrame]:
    """Fit the default mixture by word count. Also return each document's id, source and size."""
    doc_sizes = checkpointed(
        docs.select("doc_id", "source", mixing.count_words().alias("size"))
    )
    return (
        mixing.Mixture.fit(doc_sizes, mixing.cyclic_weights(doc_sizes, SOURCE_WEIGHTS)),
        doc_sizes,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many copies of each document to sample, with source weights cycling 5, 2, 1.

    The mixture has the same word count as the corpus and at most three copies of any document.
    """
    mixture, doc_sizes = fit_source_mix(read(spark, data_dir, "documents"))
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixture.with_copies(doc_sizes).select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "rate"
    )


def secret_scan(
    spark: SparkSession, data_dir: str, ledger: str | None = None
) -> DataFrame:
    """Locate the secrets in every document, scanning only content not yet recorded in ``ledger``.

    The counts and ``base_sha256`` cover only the generic secret kinds; ``spans`` covers all kinds.
    """

    def format_spans(spans: Column | str) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    docs = read(spark, data_dir, "documents")
    return secret_ledger.scan_secrets(
        docs, resolve_output_folder(spark, ledger, "secret_ledger")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        F.sha2(format_spans(filter_spans(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("spans").alias("spans"),
    )
