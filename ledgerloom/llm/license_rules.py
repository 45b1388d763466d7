"""Sentence patterns for license notices, and rules that map sentence sequences to licenses.

Sentence patterns are Java regular expressions over normalized text: lowercased, with "licence" spelled "license" and
punctuation replaced by single spaces, so "Version 2.0" becomes "version 2 0". Rules are regular expressions over
sentence identifiers. In both lists the first matching entry takes precedence. Licenses use their SPDX identifiers.

Java's regex engine recurses on each repetition of a non-possessive group, so rules must repeat groups only with ``*+``.
"""

from typing import NamedTuple

# An unrecognized sentence is labeled UNKNOWN if it contains one of these terms. Recognized sentences need not contain any.
LEGAL_TERMS = (
    "licen",
    "copyright",
    "rights",
    "warrant",
    "permi",
    "domain",
    "commons",
    "gpl",
    "cc by",
    "cc0",
)
UNKNOWN = "UNKNOWN"
OTHER_TEXT = "TEXT"

# Matches the "+" (meaning "or later") in "GPL-2.0+" or "GPLv3+". Applies to lowercased text before punctuation is removed.
PLUS_AFTER_VERSION = (
    r"\+(?<=(?:gpl|licen[cs]e)[ ,-]{0,2}(?:version |v)?[0-9](?:\.[0-9])?\+)"
)

_ISSUED = "(?:released|distributed|published|available|provided|offered|shared)"
_GRANT = f"(?:licensed|{_ISSUED}|covered|governed)"
_GRANTED_UNDER = f"{_GRANT} (?:under|by) (?:the terms (?:and conditions )?of )?(?:either )?(?:the |an? )?"
# The lookbehind follows the conjunction so that it is not evaluated at every word.
_ADDITIONAL_LICENSE = " (?:or|and) (?<=(?:license|mit|isc|[0-9]) (?:or|and) )(?:the )?"
# Prefix required before a license name for the sentence to count as a grant rather than a mention.
_GRANT_PREFIX = (
    f"(?:{_GRANTED_UNDER}|license identifier |^license |{_ADDITIONAL_LICENSE})"
)
_FREE_SOFTWARE = "you can redistribute it and or modify it under the terms of the "
_PUBLISHED = "(?:as published by the free software foundation )?(?:either )?"

# GNU licenses as (identifier, name pattern, versions, category).
_GNU_LICENSES = (
    ("AGPL", "affero general public license", ("3.0",), "copyleft"),
    (
        "LGPL",
        "(?:lesser|library) general public license",
        ("2.1", "2.0", "3.0"),
        "weak-copyleft",
    ),
    ("GPL", "general public license", ("2.0", "3.0"), "copyleft"),
)
# Creative Commons license categories, keyed by the suffix for conditions beyond attribution.
_CC_CATEGORIES = {
    "-NC-ND": "non-commercial",
    "-NC-SA": "non-commercial",
    "-NC": "non-commercial",
    "-ND": "no-derivatives",
    "-SA": "copyleft",
    "": "permissive",
}
_CC_VERSIONS = ("2.5", "2.0", "3.0", "4.0")
_CC_CONDITIONS = {
    "NC": "nc|non ?commercial",
    "ND": "nd|no ?deriv(?:s|atives|ative works)",
    "SA": "sa|share ?alike",
}
# Licenses granted by name in a single sentence, as (identifier, name pattern, category).
_NAMED_LICENSES = (
    (
        "Apache-2.0",
        "apache (?:software )?(?:license )?(?:version |v ?)?2(?: 0)?",
        "permissive",
    ),
    ("BSD-2-Clause", "(?:bsd 2 clause|2 clause bsd|simplified bsd)", "permissive"),
    (
        "BSD-3-Clause",
        "(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)",
        "permissive",
    ),
    ("LicenseRef-BSD", "bsd(?: style| like)?(?= license|$)", "permissive"),
    ("BSL-1.0", "(?:boost software license|bsl 1 0)", "permissive"),
    (
        "EPL-2.0",
        "(?:eclipse public license|epl) (?:version |v ?)?2(?: 0)?",
        "weak-copyleft",
    ),
    ("ISC", "isc(?= license| or | and |$)", "permissive"),
    ("MIT-0", "mit (?:0|no attribution)", "permissive"),
    (
        "MIT",
        "mit(?= (?:style )?license| or | and |$|(?<=identifier mit))",
        "permissive",
    ),
    (
        "MPL-2.0",
        "(?:mozilla public license|mpl) (?:version |v ?)?2(?: 0)?",
        "weak-copyleft",
    ),
    ("CC0-1.0", "(?:creative commons )?(?:cc0|creative commons zero)", "public-domain"),
    ("Unlicense", "unlicense", "public-domain"),
)


class LicenseRule(NamedTuple):
    """A license, its restriction category, and the pattern of sentence identifiers that grants it."""

    license: str
    category: str
    sequence: str


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f" ?{_PUBLISHED}(?:version |v ?)?{major}" + (
        "(?: 0)?" if minor == "0" else f" {minor}"
    )


def _named_licenses() -> list[tuple[str, str, str]]:
    licenses = list(_NAMED_LICENSES)
    for family, name_pattern, versions, category in _GNU_LICENSES:
        title_pattern = (
            f"(?:gnu )?(?:{name_pattern}(?: {family.lower()})?|{family.lower()})"
        )
        licenses += [
            (f"{family}-{version}", title_pattern + _version_pattern(version), category)
            for version in versions
        ]
        licenses.append((f"LicenseRef-{family}", title_pattern, category))
    for suffix, category in _CC_CATEGORIES.items():
        conditions = "".join(
            f" (?:{_CC_CONDITIONS[code]})" for code in suffix.split("-")[1:]
        )
        title_pattern = f"(?:(?:creative commons )?cc by|creative commons attribution){conditions}(?: license)?"
        licenses += [
            (
                f"CC-BY{suffix}-{version}",
                title_pattern + _version_pattern(version),
                category,
            )
            for version in _CC_VERSIONS
        ]
        licenses.append((f"LicenseRef-CC-BY{suffix}", title_pattern, category))
    return licenses


LICENSE_NAME_PATTERNS = {
    f"NAMES-{license_id}": name_pattern
    for license_id, name_pattern, _ in _named_licenses()
}
LICENSE_NAME_PREFIX = f"(?:{_GRANT_PREFIX}|{_FREE_SOFTWARE}|this source code form is subject to the terms of the )"

SENTENCE_PATTERNS = {
    "DENIAL": f"(?:not|never|no longer|n t) (?:be |been )?{_GRANT} (?:under|by)",
    "OR-LATER": "or (?:at your option )?(?:any later version|later)",
    "MIT-GRANT": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT-NOTICE": "the above copyright notice and this permission notice shall be included in all copies",
    "ISC-GRANT": "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee",
    "ISC-NOTICE": "provided that the above copyright notice and this permission notice appear in all copies",
    "BSD-GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD-SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD-BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD-ENDORSE": "be used to endorse or promote products derived from this software without specific prior written permission",
    "UNENCUMBERED": "this is free and unencumbered software released into the public domain",
    "PUBLIC-DOMAIN": "(?:released|dedicated|placed|this (?:work|file|text|code) is) (?:into|in|to) the public domain",
    "AS-IS": "(?:the|this) software is provided (?:by [a-z ]{1,80} )?as is",
    "RESERVED": "all rights reserved",
    "COPYRIGHT": "copyright (?:c )?[0-9]{4}",
}

# Patterns that also match ordinary prose: "not covered by", "sooner or later", "PHP 5 and Apache 2", "published by MIT".
# They count only if the sentence also contains another kind of match, a legal term or grant wording.
GENERIC_PATTERNS = (
    SENTENCE_PATTERNS["DENIAL"],
    SENTENCE_PATTERNS["OR-LATER"],
    " (?:or|and) .*",
    f"{_ISSUED} by (?:the )?(?:mit|isc)",
)
GRANT_WORDING = rf"\b{_GRANT} under\b"

# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "weak-copyleft",
    "permissive",
    "public-domain",
)

_ANY_GRANT = "NAMES-|[A-Z]+-GRANT|UNENCUMBERED|PUBLIC-DOMAIN"
RULES = [
    LicenseRule(
        "BSD-3-Clause", "permissive", "BSD-GRANT BSD-SOURCE BSD-BINARY BSD-ENDORSE"
    ),
    LicenseRule(
        "BSD-2-Clause",
        "permissive",
        "BSD-GRANT BSD-SOURCE BSD-BINARY(?! (?:TEXT |UNKNOWN )*+BSD-ENDORSE)",
    ),
    LicenseRule("MIT", "permissive", "MIT-GRANT MIT-NOTICE"),
    LicenseRule("MIT-0", "permissive", "MIT-GRANT AS-IS"),
    LicenseRule("ISC", "permissive", "ISC-GRANT ISC-NOTICE"),
    LicenseRule("0BSD", "permissive", "ISC-GRANT AS-IS"),
    LicenseRule("Unlicense", "public-domain", "UNENCUMBERED"),
    *(
        LicenseRule(
            f"{family}-{version}-{scope}",
            category,
            f"NAMES-{family}-{version}{sequence_suffix}",
        )
        for family, _, versions, category in _GNU_LICENSES
        for version in versions
        for scope, sequence_suffix in (("or-later", " OR-LATER"), ("only", ""))
    ),
    *(
        LicenseRule(license_id, category, f"NAMES-{license_id}")
        for license_id, _, category in _named_licenses()
        if not license_id.startswith(tuple(family for family, *_ in _GNU_LICENSES))
    ),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "PUBLIC-DOMAIN"),
    # Only the last RESERVED sentence can match, so each lookahead stops at the next one instead of scanning to the end.
    LicenseRule(
        "LicenseRef-All-Rights-Reserved",
        "proprietary",
        f"RESERVED(?!.*? (?:RESERVED|{_ANY_GRANT}))",
    ),
]
