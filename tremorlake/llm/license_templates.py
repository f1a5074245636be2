"""Templates for matching common license texts and license notices."""

from tremorlake.llm.template_automaton import Template


def _optional(text: str) -> str:
    return f"<<beginOptional>>{text}<<endOptional>>"


def _one_of(alternatives: str) -> str:
    return f'<<var;match="{alternatives}">>'


_NAME = '<<var;name="name";match=".+">>'
_BULLET = _optional(_one_of("1|2|3|a|b|c"))
_LICENSE = _one_of("license|licence")
_LICENSED_UNDER = f"""{_one_of("licensed|licenced|released|distributed|available|published|provided")} under
    {_optional("the terms of")} {_optional(_one_of("the|a|an"))}"""

_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of {_NAME}, to deal in
    the {_NAME} without restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the {_NAME}, and to permit persons to whom the {_NAME} furnished
    to do so, subject to the following conditions: The above copyright notice and this permission notice
    {_optional("(including the next paragraph)")} shall be included in all copies or substantial portions"""

_ISC = f"""Permission to use, copy, modify, and{_optional("/or")} distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission notice appear in
    all copies."""

_BSD_CONDITIONS = f"""Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: {_BULLET} Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. {_BULLET} Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in
    the documentation and/or other materials provided with the distribution."""

_BSD_ENDORSEMENT = f"""{_BULLET} {_optional("Neither")} the {_one_of("name|names")} of {_NAME} be used to endorse or
    promote products derived from this software without specific prior written permission."""

# GNU licenses as (label, name, versions).
_GNU = (
    ("gpl", "General", ("2.0", "3.0")),
    ("lgpl", f"{_one_of('Lesser|Library')} General", ("2.1", "3.0")),
    ("agpl", "Affero General", ("3.0",)),
)

# Creative Commons conditions beyond attribution, and their valid combinations.
_CC_CONDITIONS = {
    "nc": "NonCommercial|Non Commercial",
    "nd": "NoDerivatives|NoDerivs|No Derivatives",
    "sa": "ShareAlike|Share Alike",
}
_CC_KINDS = ("nc", "nd", "sa", "nc-nd", "nc-sa")


def _version(version: str) -> str:
    """Build a pattern matching common version formats, such as 3, 3.0, v3 and version 3."""
    major, minor = version.split(".")
    major_pattern = f"{_optional(_one_of('version|v'))} {_one_of(f'{major}|v{major}')}"
    return f"{major_pattern} {_optional(minor) if minor == '0' else minor}"


def _gnu_notice(name: str, version: str) -> str:
    publisher = _optional(
        f"as published by the Free Software Foundation; {_optional('either')}"
    )
    return f"GNU {name} Public {_LICENSE} {publisher} {_version(version)}"


def _creative_commons(kind: str) -> str:
    return " ".join(
        [
            "Creative Commons Attribution",
            *(_one_of(_CC_CONDITIONS[part]) for part in kind.split("-")),
        ]
    )


_NOTICE_TEMPLATES = (
    Template("mit", _MIT),
    Template("mit", f"{_LICENSED_UNDER} MIT {_LICENSE}"),
    Template("isc", _ISC),
    Template("isc", f"{_LICENSED_UNDER} ISC {_LICENSE}"),
    Template("bsd-2-clause", f"{_BSD_CONDITIONS} THIS SOFTWARE IS PROVIDED"),
    Template(
        "bsd-2-clause",
        f"{_LICENSED_UNDER} {_one_of('BSD 2-Clause|2-Clause BSD|Simplified BSD')} {_LICENSE}",
    ),
    Template("bsd-3-clause", f"{_BSD_CONDITIONS} {_BSD_ENDORSEMENT}"),
    Template(
        "bsd-3-clause",
        f"{_LICENSED_UNDER} {_one_of('BSD 3-Clause|3-Clause BSD|New BSD')} {_LICENSE}",
    ),
    Template(
        "apache-2.0",
        f"{_optional(_LICENSED_UNDER)} Apache {_optional('Software')} {_LICENSE}, {_version('2.0')}",
    ),
    Template(
        "mpl-2.0",
        f"{_optional(_LICENSED_UNDER)} Mozilla Public {_LICENSE}, {_version('2.0')}",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    Template(
        "cc0-1.0", f"{_optional(_LICENSED_UNDER)} CC0 1.0 {_optional('Universal')}"
    ),
    *(
        Template(f"{label}-{v}", _gnu_notice(name, v))
        for label, name, versions in _GNU
        for v in versions
    ),
    *(
        Template(f"cc-by-{kind}", f"{_optional(_LICENSED_UNDER)} CC BY-{kind}")
        for kind in _CC_KINDS
    ),
    *(Template(f"cc-by-{kind}", _creative_commons(kind)) for kind in _CC_KINDS),
)

# Phrases that identify a license family regardless of the surrounding text.
BASE_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

LICENSE_TEMPLATES = (
    *BASE_PHRASES,
    *_NOTICE_TEMPLATES,
    *(
        Template(label, f"SPDX-License-Identifier: {label}")
        for label in dict(_NOTICE_TEMPLATES)
    ),
)
