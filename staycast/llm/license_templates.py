"""Default templates for licence detection."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A text template that identifies the licence ``label``.

    A text may match ``wording`` approximately, but must contain each of the ``key_phrases``
    verbatim. Without key phrases, the entire wording must match.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Short phrases that identify a licence family anywhere in a text.
MENTIONS = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

_GNU_GRANT = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as "
    "published by the Free Software Foundation, either version {version} of the License, or (at "
    "your option) any later version."
)
# Label, name and version of each GNU licence.
_GNU = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
# Short and long name of each set of Creative Commons conditions beyond attribution.
_CREATIVE_COMMONS = (
    ("sa", "ShareAlike"),
    ("nd", "NoDerivatives"),
    ("nc", "NonCommercial"),
    ("nc-sa", "NonCommercial-ShareAlike"),
    ("nc-nd", "NonCommercial-NoDerivatives"),
)
# Licences that are also recognised by their SPDX tag.
_SPDX_IDS = (
    "mit",
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "isc",
    "mpl-2.0",
    "unlicense",
)

# The standard notices and the usual one-line declarations of common public licences.
NOTICES = (
    Template("mit", "MIT License"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted", "without restriction"),
    ),
    Template("apache-2.0", "Apache License, Version 2.0"),
    Template("apache-2.0", "Apache License 2.0"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: Redistributions of source code "
        "must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        ("redistribution and use", "must retain"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
        ("permission to use", "with or without fee"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("mozilla public license", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Template("cc0-1.0", "CC0 1.0"),
    Template("cc-by", "Creative Commons Attribution"),
    *(Template(f"cc-by-{short}", f"CC BY-{short}") for short, _ in _CREATIVE_COMMONS),
    *(
        Template(f"cc-by-{short}", f"Creative Commons Attribution-{name}")
        for short, name in _CREATIVE_COMMONS
    ),
    *(Template(label, f"{name}, version {version}") for label, name, version in _GNU),
    *(
        Template(
            label,
            _GNU_GRANT.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, name, version in _GNU
    ),
    *(
        Template(label, f"SPDX-License-Identifier: {label}")
        for label in (*_SPDX_IDS, *(label for label, _, _ in _GNU))
    ),
)

TEMPLATES = MENTIONS + NOTICES
