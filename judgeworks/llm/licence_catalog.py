"""Sentence patterns for well-known public licence notices, and the rules that identify a licence.

Patterns are Java regular expressions matched against normalised sentences: lower case, "license"
spelt with an s, and punctuation replaced by single spaces, so "Version 2.0" becomes "version 2 0".
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "weak_copyleft", "copyleft", "restricted")


@dataclass(frozen=True)
class LicenceRule:
    """A licence and the sequence of sentence ids that identifies it. ``?`` marks an optional id."""

    licence: str
    category: str
    sentences: str


@dataclass(frozen=True)
class LicenceCatalog:
    """The patterns and rules used by a licence scan.

    ``keywords`` is a prefilter regex: only sentences that match it are tested against
    ``sentences``. ``rules`` are applied in order and consume the sentences they match, so a rule
    must precede any rule that matches a part of it.
    """

    keywords: str
    sentences: Mapping[str, str]
    rules: Sequence[LicenceRule]


_GRANT_PATTERN = (
    r"(?<!not )(?<!never )(?<!no longer )\b(?:(?:licensed|released|distributed|available|published"
    r"|provided|modify it) under|subject to|governed by|spdx license identifier)"
    r" (?:the terms (?:and conditions )?of )?(?:the |an? )?"
)
_VERSION_PATTERN = (
    r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
    r" ?(?:version |v ?)?"
)
_CC_BY_PATTERN = r"(?:cc by|creative commons attribution)"
_NC = r" (?:nc|non ?commercial)\b"
_ND = r" (?:nd|no ?deriv\w+)\b"
_SA = r" (?:sa|share ?alike)\b"
_GPL_PATTERN = r"(?:gnu )?(?:general public license|gpl)"
_LGPL_PATTERN = r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"

# Licences granted by name in a single sentence: (SPDX-style identifier, category, name pattern).
_NAMED_LICENCES = (
    ("MIT", "permissive", r"mit\b"),
    ("ISC", "permissive", r"isc\b"),
    ("Zlib", "permissive", r"zlib\b"),
    ("Apache-2.0", "permissive", rf"apache(?: software)?{_VERSION_PATTERN}2\b"),
    ("BSD-2-Clause", "permissive", r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    ("BSD-3-Clause", "permissive", r"(?:bsd 3 clause|(?:3 clause|new|modified) bsd)"),
    ("BSL-1.0", "permissive", r"(?:boost software license|bsl 1 0)"),
    ("MPL-2.0", "weak_copyleft", rf"(?:mozilla public|mpl){_VERSION_PATTERN}2\b"),
    ("EPL-2.0", "weak_copyleft", rf"(?:eclipse public|epl){_VERSION_PATTERN}2\b"),
    ("LGPL-2.1", "weak_copyleft", rf"{_LGPL_PATTERN}{_VERSION_PATTERN}2 1\b"),
    ("LGPL-3.0", "weak_copyleft", rf"{_LGPL_PATTERN}{_VERSION_PATTERN}3\b"),
    ("LGPL", "weak_copyleft", rf"{_LGPL_PATTERN}(?!{_VERSION_PATTERN}(?:2 1|3)\b)"),
    ("GPL-2.0", "copyleft", rf"{_GPL_PATTERN}{_VERSION_PATTERN}2\b"),
    ("GPL-3.0", "copyleft", rf"{_GPL_PATTERN}{_VERSION_PATTERN}3\b"),
    ("GPL", "copyleft", rf"{_GPL_PATTERN}(?!{_VERSION_PATTERN}[23]\b)"),
    (
        "AGPL-3.0",
        "copyleft",
        rf"(?:gnu )?(?:affero general public|agpl){_VERSION_PATTERN}3\b",
    ),
    ("CC0-1.0", "public_domain", r"(?:cc0|creative commons zero)\b"),
    ("Unlicense", "public_domain", r"unlicense\b"),
)
_CREATIVE_COMMONS_LICENCES = (
    ("CC-BY", "permissive", ""),
    ("CC-BY-SA", "copyleft", _SA),
    ("CC-BY-ND", "restricted", _ND),
    ("CC-BY-NC", "restricted", _NC),
    ("CC-BY-NC-SA", "restricted", _NC + _SA),
    ("CC-BY-NC-ND", "restricted", _NC + _ND),
)
_NAMED_LICENCES += tuple(
    (
        f"{name}-{version}.0",
        category,
        rf"{_CC_BY_PATTERN}{terms}{_VERSION_PATTERN}{version}\b",
    )
    for name, category, terms in _CREATIVE_COMMONS_LICENCES
    for version in (3, 4)
)

# Patterns that identify individual sentences of a full licence text or a standard header.
_CLAUSE_PATTERNS = {
    "copyright": r"(?:copyright (?:c |© )?|© )\d{4}",
    "all_rights_reserved": r"all rights reserved",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice shall be included",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted",
    "bsd_permission": r"redistribution and use in source and binary forms with or without",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "apache_compliance": r"you may not use this file except in compliance with the license",
    "apache_copy": r"you may obtain a copy of the license at",
    "gnu_free_software": r"is free software you can redistribute it",
    "gnu_later_version": r"or at your option any later version",
    "gnu_no_warranty": r"distributed in the hope that it will be useful but without any warranty",
    "unlicense_release": r"this is free and unencumbered software released into the public domain",
    "public_domain": r"(?<!not )\b(?:dedicated to|placed in(?:to)?|work is in) the public domain",
    "as_is": r"software is provided (?:by .{1,80} )?as is",
}

_BSD_CLAUSES = "bsd_permission bsd_source bsd_binary"
# Licence headers often start with "all rights reserved" even though they then grant a licence.
_HEADER_CLAUSES = "all_rights_reserved? copyright? gnu_free_software?"
_CLAUSE_SEQUENCES = (
    ("BSD-4-Clause", "permissive", f"{_BSD_CLAUSES} bsd_advertising bsd_endorsement"),
    ("BSD-3-Clause", "permissive", f"{_BSD_CLAUSES} bsd_endorsement"),
    ("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    ("MIT", "permissive", "mit_permission mit_notice"),
    ("MIT-0", "permissive", "mit_permission as_is"),
    ("ISC", "permissive", "isc_permission as_is"),
    ("Unlicense", "public_domain", "unlicense_release"),
    ("Public-Domain", "public_domain", "public_domain"),
    *(
        (f"{name}-or-later", category, f"grant:{name} gnu_later_version")
        for name, category, _ in _NAMED_LICENCES
        if "GPL-" in name
    ),
    *((name, category, f"grant:{name}") for name, category, _ in _NAMED_LICENCES),
)

COMMON_LICENCES = LicenceCatalog(
    keywords="licen[cs]|copyright|©|rights|permission|redistribut|software|warrant|domain"
    "|under|subject|governed",
    sentences=_CLAUSE_PATTERNS
    | {
        f"grant:{name}": _GRANT_PATTERN + pattern
        for name, _, pattern in _NAMED_LICENCES
    },
    rules=(
        *(
            LicenceRule(name, category, f"{_HEADER_CLAUSES} {clauses}")
            for name, category, clauses in _CLAUSE_SEQUENCES
        ),
        LicenceRule("All-Rights-Reserved", "restricted", "all_rights_reserved"),
    ),
)
