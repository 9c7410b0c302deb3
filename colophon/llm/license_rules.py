"""Default signature rules for the license scan, loaded from `license_signatures.txt`."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files


@dataclass(frozen=True)
class LicenseRule:
    """A regex rule matched against normalized text: lowercase words separated by single spaces.

    For example, "Version 2.0" is normalized to `version 2 0`. Every match must contain one of
    `keywords` as a whole word.
    """

    label: str
    keywords: tuple[str, ...]
    pattern: str
    priority: int = 1
    confidence: float = 0.6


# (priority, confidence) for each kind of evidence.
_PRIORITY_AND_SCORE_BY_KIND = {
    "tag": (4, 1.0),
    "text": (3, 0.95),
    "version": (2, 0.9),
    "name": (1, 0.6),
    "hint": (0, 0.3),
}
# Shared regex fragments, referenced in patterns as `<NAME>`.
_PATTERN_MACROS = {
    "LICENSE": "licen[sc]e",
    "SPDX": "spdx licen[sc]e identifier",
    "V": "(?:version |ver |v ?)?",
    "FSF": "(?: as published by the free software foundation)?(?: either)?",
    "LATER": "(?: of the licen[sc]e)? or (?:at your option )?(?:any )?later(?: version)?",
    "CC": "creative commons attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:s|atives|ative works)",
    "SA": "share ?alike",
}

BASE_RULES = (
    LicenseRule("mit", ("mit",), "mit license"),
    LicenseRule("apache", ("apache",), "apache license"),
    LicenseRule("gpl", ("general",), "general public license"),
)


def _load_signature_rules() -> Iterator[LicenseRule]:
    content = (files(__package__) / "license_signatures.txt").read_text(
        encoding="utf-8"
    )
    for line in content.splitlines():
        if line and not line.startswith("#"):
            kind, label, keywords, pattern = line.split(maxsplit=3)
            expanded = re.sub(
                r"<([A-Z]+)>", lambda match: _PATTERN_MACROS[match[1]], pattern
            )
            yield LicenseRule(
                label,
                tuple(keywords.split(",")),
                expanded,
                *_PRIORITY_AND_SCORE_BY_KIND[kind]
            )


RULES = (*BASE_RULES, *_load_signature_rules())
