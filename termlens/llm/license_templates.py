"""Templates for common public licenses and their notices, in SPDX template markup."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A text variant of a license. ``name`` identifies the variant and ``label`` the license."""

    name: str
    label: str
    markup: str


# Short phrases that mention a license by name.
KEY_PHRASES = (
    LicenseTemplate("mit-phrase", "mit", "under the MIT license"),
    LicenseTemplate("apache-2-phrase", "apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc-phrase", "cc-by-nc", "CC BY-NC"),
)

_LICENSE = '<<var;name="license";original="License";match="license|licence">>'
_GRANTED = (
    '<<var;name="granted";original="licensed";'
    'match="licensed|licenced|released|distributed|published|available">>'
    " under <<beginOptional>>the terms of<<endOptional>>"
    ' <<var;name="article";original="the";match="the|a|">>'
)
_VERSION = (
    '<<var;name="version";original="version 3";'
    'match="version 2|version 2 0|version 2 1|version 3|version 3 0|v2|v2 0|v2 1|v3|v3 0|">>'
)
_CC_VERSION = '<<var;name="version";original="4.0";match="1 0|2 0|2 5|3 0|4 0">>'
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    <<var;name="bullet";original="1.";match="1|a|">> Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer.
    <<var;name="bullet";original="2.";match="2|b|">> Redistributions in binary form must reproduce
    the above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution.
"""
_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY <<var;name="holder";original="THE COPYRIGHT HOLDERS";match=".+">>
    "AS IS" AND ANY <<var;name="express";original="EXPRESS";match="express|expressed">> OR IMPLIED
    WARRANTIES
"""


def _build_gnu_templates(label: str, variant: str) -> tuple[LicenseTemplate, ...]:
    title = f"GNU {variant} General Public {_LICENSE}"
    header = f"""
        is free software: you can redistribute it and/or modify it under the terms of the {title}
        {_VERSION} as published by the Free Software Foundation
        <<beginOptional>>, either {_VERSION} of the License, or
        <<beginOptional>>(at your option)<<endOptional>> any later version.<<endOptional>>
    """
    return (
        LicenseTemplate(f"{label}-notice", label, f"{_GRANTED} {title} {_VERSION}"),
        LicenseTemplate(f"{label}-header", label, header),
    )


def _build_creative_commons_template(label: str, title: str) -> LicenseTemplate:
    names = f'<<var;name="title";original="{label}";match="{label}|Creative Commons {title}">>'
    suffix = f"<<beginOptional>>International<<beginOptional>>{_LICENSE}<<endOptional>>"
    markup = f"{_GRANTED} {names} {_CC_VERSION} {suffix}<<endOptional>>"
    return LicenseTemplate(f"{label}-notice", label, markup)


NOTICES = (
    LicenseTemplate("mit-notice", "mit", f"{_GRANTED} MIT {_LICENSE}"),
    LicenseTemplate(
        "mit-text",
        "mit",
        """
        <<beginOptional>>MIT License<<endOptional>>
        <<beginOptional>>Copyright <<var;name="holder";original="(c)";match=".+">><<endOptional>>
        Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<var;name="work";original="this software and associated documentation files";match=".+">>
        to deal in the <<var;name="work";original="Software";match="software|materials">> without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the
        <<var;name="work";original="Software";match="software|materials">>, and to permit persons
        to whom the <<var;name="work";original="Software is";match="software is|materials are">>
        furnished to do so, subject to the following conditions: The above copyright notice and
        this permission notice <<beginOptional>>(including the next paragraph)<<endOptional>> shall
        be included in all copies or substantial portions of the
        <<var;name="work";original="Software";match="software|materials">>.
        """,
    ),
    LicenseTemplate(
        "apache-2-header",
        "apache-2",
        f"""
        {_GRANTED} Apache {_LICENSE}, <<beginOptional>>Version<<endOptional>> 2.0
        <<beginOptional>>(the "License"); you may not use
        <<var;name="work";original="this file";match=".+">> except in compliance with the License.
        <<endOptional>>
        """,
    ),
    LicenseTemplate(
        "bsd-2-clause-text", "bsd-2-clause", _BSD_CONDITIONS + _BSD_DISCLAIMER
    ),
    LicenseTemplate(
        "bsd-3-clause-text",
        "bsd-3-clause",
        f"""
        {_BSD_CONDITIONS} <<var;name="bullet";original="3.";match="3|c|">> Neither the
        <<var;name="names";original="name of the holder nor of its contributors";match=".+">>
        may be used to endorse or promote products derived from this software without specific
        prior written permission. {_BSD_DISCLAIMER}
        """,
    ),
    LicenseTemplate(
        "isc-text",
        "isc",
        """
        Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this
        software for any purpose with or without fee is hereby granted, provided that the above
        copyright notice and this permission notice appear in all copies.
        """,
    ),
    LicenseTemplate(
        "mpl-2-header",
        "mpl-2",
        """
        This Source Code Form is subject to the terms of the Mozilla Public License,
        <<var;name="version";original="v.";match="v|version">> 2.0.
        """,
    ),
    LicenseTemplate(
        "unlicense-text",
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    *_build_gnu_templates("gpl", ""),
    *_build_gnu_templates(
        "lgpl", '<<var;name="variant";original="Lesser";match="lesser|library">>'
    ),
    *_build_gnu_templates("agpl", "Affero"),
    _build_creative_commons_template("cc-by", "Attribution"),
    _build_creative_commons_template("cc-by-sa", "Attribution-ShareAlike"),
    _build_creative_commons_template("cc-by-nd", "Attribution-NoDerivatives"),
    _build_creative_commons_template("cc-by-nc", "Attribution-NonCommercial"),
    LicenseTemplate(
        "reserved-notice",
        "all-rights-reserved",
        """
        <<beginOptional>>Copyright <<var;name="holder";original="(c)";match=".*">><<endOptional>>
        All rights reserved.
        """,
    ),
)

TEMPLATES = KEY_PHRASES + NOTICES
