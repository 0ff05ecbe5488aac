"""Notice templates for detecting public licences, in their publishers' original wording."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice template. Square brackets in `text` mark required key phrases."""

    label: str
    text: str


# Phrases that are sufficient evidence on their own. Every occurrence is counted.
BASE_PHRASES = (
    Template("cc-by", "[cc by]"),
    Template("gpl", "[general public license]"),
    Template("reserved", "[all rights reserved]"),
)

_GNU_GRANT = (
    "you can redistribute it and/or modify it under the terms of the [GNU {name} Public License] "
    "as published by the Free Software Foundation; either [version {version}] of the License"
)
_GNU_LICENSES = (
    ("gpl-2.0", "General", "2"),
    ("gpl-3.0", "General", "3"),
    ("lgpl-2.1", "Lesser General", "2.1"),
    ("lgpl-3.0", "Lesser General", "3"),
    ("agpl-3.0", "Affero General", "3"),
)
_CREATIVE_COMMONS_TERMS = (
    ("sa", "ShareAlike"),
    ("nd", "NoDerivatives"),
    ("nc", "NonCommercial"),
    ("nc-sa", "NonCommercial-ShareAlike"),
    ("nc-nd", "NonCommercial-NoDerivatives"),
)

_PROSE_NOTICES = (
    Template("mit", "under the [MIT License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    Template("apache-2.0", "under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "[Apache License 2.0]"),
    Template("apache-2.0", "[apache.org/licenses/LICENSE-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template("bsd-2-clause", "[BSD 2-Clause] License"),
    Template("bsd-3-clause", "[BSD 3-Clause] License"),
    Template(
        "bsd-3-clause",
        "may be used to [endorse or promote products derived] from this software without specific "
        "prior written permission",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template("epl-2.0", "under the terms of the [Eclipse Public License] [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0-1.0", "[CC0 1.0] Universal"),
    Template("cc-by", "[Creative Commons Attribution]"),
    *(
        Template(f"cc-by-{code}", f"[CC BY-{code}]")
        for code, _ in _CREATIVE_COMMONS_TERMS
    ),
    *(
        Template(f"cc-by-{code}", f"[Creative Commons Attribution-{terms}]")
        for code, terms in _CREATIVE_COMMONS_TERMS
    ),
    *(
        Template(label, wording.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
        for wording in (_GNU_GRANT, "[GNU {name} Public License], [version {version}]")
    ),
)

NOTICES = (
    *_PROSE_NOTICES,
    *(
        Template(label, f"[SPDX-License-Identifier: {label}]")
        for label in dict.fromkeys(notice.label for notice in _PROSE_NOTICES)
    ),
)
