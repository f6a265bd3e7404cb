"""The default catalog of licence sentence patterns and matching rules.

Patterns are matched within a normalised sentence: lowercased, with the American spelling of
"license", each run of non-alphanumeric characters collapsed to one space, and a space at both ends.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple


class LicenseRule(NamedTuple):
    """Matches a licence when the ids in ``sentences`` occur in order. A trailing ``?`` marks a
    sentence as optional; the first is always required."""

    license: str
    category: str
    sentences: str


@dataclass(frozen=True)
class LicenseCatalog:
    """Regex patterns for known ``sentences``, keyed by id, and ``rules`` in priority order.

    ``cues`` are prefilter keywords. Every known sentence must contain one, because sentences
    without any skip pattern matching.
    """

    sentences: Mapping[str, str]
    rules: Sequence[LicenseRule]
    cues: Sequence[str]


# Matches a phrase that grants the licence named later in the sentence, unless it is negated.
_GRANT = (
    "(?<! not )(?<! never )(?<! no longer )(?<!n t )"
    "(?:(?:licensed|released|distributed|published|provided|available|shared|modify it)"
    "(?: to you)? under|subject to the terms of|governed by|spdx license identifier"
    "|(?<=^ )license)"
)
_VERSION = (
    "(?: as published by the free software foundation)?(?: either)?(?: version)? ?v? ?"
)
_CC_BY_PREFIX = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_SA = "(?:sa|share ?alike)"

# Patterns for the licence name in a grant statement.
_LICENSE_NAME_PATTERNS = {
    "AGPL_3": f"(?:affero general public license|agpl){_VERSION}3",
    "GPL_3": f"(?:gnu general public license|gpl){_VERSION}3",
    "GPL_2": f"(?:gnu general public license|gpl){_VERSION}2",
    "LGPL_3": f"(?:lesser general public license|lgpl){_VERSION}3",
    "LGPL_2_1": f"(?:lesser general public license|lgpl){_VERSION}2 1",
    "GPL": f"(?:gnu general public license|gpl)(?!(?: gpl)?{_VERSION}[23])",
    "MPL_2": f"(?:mozilla public license|mpl){_VERSION}2",
    "EPL_2": f"(?:eclipse public license|epl){_VERSION}2",
    "APACHE_2": f"apache(?: software)?(?: license)?{_VERSION}2",
    "MIT": "mit(?= license| style| or | and | $)",
    "BSD_3": "(?:bsd 3 clause|3 clause bsd|new bsd)",
    "BSD_2": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "ISC": "isc(?= license| $)",
    "CC_BY_NC_ND": f"{_CC_BY_PREFIX} {_NC} {_ND}",
    "CC_BY_NC_SA": f"{_CC_BY_PREFIX} {_NC} {_SA}",
    "CC_BY_NC": f"{_CC_BY_PREFIX} {_NC}(?! {_ND} | {_SA} )",
    "CC_BY_ND": f"{_CC_BY_PREFIX} {_ND}",
    "CC_BY_SA": f"{_CC_BY_PREFIX} {_SA}",
    "CC_BY": f"{_CC_BY_PREFIX}(?! {_NC} | {_ND} | {_SA} )",
    "CC0": "(?:cc0|creative commons zero)",
}

# Grant statements, their version qualifiers, and key phrases from well-known licence texts.
_SENTENCE_PATTERNS = {
    **{
        f"UNDER_{key}": f"{_GRANT} (?:.{{0,120}} )?{pattern}"
        for key, pattern in _LICENSE_NAME_PATTERNS.items()
    },
    "OR_LATER": "(?:license|gpl).{0,120} (?:any later version|or later)",
    "COMMONS_4": f"{_CC_BY_PREFIX}[a-z ]{{0,40}} 4 0",
    "COMMONS_3": f"{_CC_BY_PREFIX}[a-z ]{{0,40}} 3 0",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "this permission notice shall be included in all copies",
    "ISC_GRANT": "permission to use copy modify and(?: or)? distribute this software",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification",
    "BSD_SOURCE": "redistributions of source code must retain the above copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the above copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software",
    "BSD_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "AS_IS": "software is provided (?:by .{0,80} )?as is",
    "UNLICENSE": "this is free and unencumbered software released into the public domain",
    "PUBLIC_DOMAIN": "(?<! not )(?:dedicated to|placed in|work is in) the public domain",
    "RIGHTS_RESERVED": "all rights reserved",
}


def _build_gnu_rules(name: str, sentence_id: str, category: str) -> list[LicenseRule]:
    return [
        LicenseRule(f"{name}-or-later", category, f"{sentence_id} OR_LATER"),
        LicenseRule(f"{name}-only", category, sentence_id),
    ]


def _build_cc_rules(name: str, category: str) -> list[LicenseRule]:
    sentence_id = f"UNDER_{name.replace('-', '_')}"
    return [
        LicenseRule(f"{name}-4.0", category, f"{sentence_id} COMMONS_4"),
        LicenseRule(f"{name}-3.0", category, f"{sentence_id} COMMONS_3"),
        LicenseRule(name, category, sentence_id),
    ]


# SPDX identifiers, from most to least restrictive. "All rights reserved" comes last as a fallback,
# because it also appears in the header of many open licences.
_RULES = [
    *_build_cc_rules("CC-BY-NC-ND", "noncommercial"),
    *_build_cc_rules("CC-BY-NC-SA", "noncommercial"),
    *_build_cc_rules("CC-BY-NC", "noncommercial"),
    *_build_cc_rules("CC-BY-ND", "no_derivatives"),
    *_build_gnu_rules("AGPL-3.0", "UNDER_AGPL_3", "copyleft"),
    *_build_gnu_rules("GPL-3.0", "UNDER_GPL_3", "copyleft"),
    *_build_gnu_rules("GPL-2.0", "UNDER_GPL_2", "copyleft"),
    LicenseRule("GPL-1.0-or-later", "copyleft", "UNDER_GPL"),
    *_build_cc_rules("CC-BY-SA", "copyleft"),
    *_build_gnu_rules("LGPL-3.0", "UNDER_LGPL_3", "weak_copyleft"),
    *_build_gnu_rules("LGPL-2.1", "UNDER_LGPL_2_1", "weak_copyleft"),
    LicenseRule("MPL-2.0", "weak_copyleft", "UNDER_MPL_2"),
    LicenseRule("EPL-2.0", "weak_copyleft", "UNDER_EPL_2"),
    *_build_cc_rules("CC-BY", "permissive"),
    LicenseRule("Apache-2.0", "permissive", "UNDER_APACHE_2"),
    LicenseRule(
        "BSD-4-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING"
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ENDORSEMENT"
    ),
    LicenseRule("BSD-3-Clause", "permissive", "UNDER_BSD_3"),
    LicenseRule("BSD-2-Clause", "permissive", "BSD_GRANT BSD_SOURCE BSD_BINARY AS_IS?"),
    LicenseRule("BSD-2-Clause", "permissive", "UNDER_BSD_2"),
    LicenseRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE AS_IS?"),
    LicenseRule("MIT", "permissive", "UNDER_MIT"),
    LicenseRule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    LicenseRule("ISC", "permissive", "ISC_GRANT AS_IS"),
    LicenseRule("ISC", "permissive", "UNDER_ISC"),
    LicenseRule("CC0-1.0", "public_domain", "UNDER_CC0"),
    LicenseRule("Unlicense", "public_domain", "UNLICENSE"),
    LicenseRule("Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    LicenseRule("All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
]

_KEYWORDS = "licen under terms governed gpl permission redistribution software domain reserved".split()

DEFAULT_CATALOG = LicenseCatalog(_SENTENCE_PATTERNS, _RULES, _KEYWORDS)
