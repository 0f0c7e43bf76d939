"""Signatures of software and content licences.

Signatures match normalised text: lower-cased words with one space between them,
so ``Apache-2.0`` reads ``apache 2 0``. Each licence is written down once, with
its names, its SPDX identifiers, its web addresses and phrases of its own text;
each of these gives ordered rules of a kind.
"""

from __future__ import annotations

import re
from typing import NamedTuple

#: label: (names, identifiers, addresses, phrases of the licence text); regular expressions over normalised words
LICENSES: dict[str, tuple[list[str], list[str], list[str], list[str]]] = {
    "apache": (
        ["apache (?:software )?license(?: version)?(?: [12](?: [01])?)?", "apache 2(?: 0)?", "asl 2 0"],
        ["apache (?:1 0|1 1|2 0)"], ["apache org licenses"],
        ["you may not use this file except in compliance with the license"],
    ),
    "mit": (
        ["mit license", "mit licence", "expat license", "x11 license"], ["mit(?: 0)?", "x11"],
        ["opensource org licenses? mit"],
        ["permission is hereby granted free of charge to any person obtaining a copy"],
    ),
    "agpl": (
        ["(?:gnu )?affero general public licen[sc]e(?: version)?(?: v?3)?(?: 0)?", "agpl ?v?3?"],
        ["agpl 3 0(?: only| or later)?"], ["gnu org licenses agpl"], ["remote network interaction"],
    ),
    "lgpl": (
        ["(?:gnu )?(?:lesser|library) general public licen[sc]e(?: version)?(?: v?[23])?(?: [01])?", "lgpl ?v?[23]?(?: [01])?"],
        ["lgpl (?:2 0|2 1|3 0)(?: only| or later)?"], ["gnu org licenses lgpl", "gnu org copyleft lesser"],
        ["this library is free software you can redistribute it"],
    ),
    "gpl": (
        ["(?:gnu )?general public licen[sc]e(?: version)?(?: v?[123])?(?: 0)?", "(?:gnu )?gpl ?v?[123]?(?: 0)?"],
        ["gpl (?:1 0|2 0|3 0)(?: only| or later)?"], ["gnu org licenses gpl", "gnu org copyleft gpl"],
        ["this program is free software you can redistribute it"],
    ),
    "gfdl": (
        ["(?:gnu )?free documentation licen[sc]e(?: version)?(?: 1 [123])?", "gfdl"],
        ["gfdl 1 [123](?: only| or later)?"], ["gnu org licenses fdl"],
        ["no invariant sections no front cover texts"],
    ),
    "bsd": (
        ["(?:[0234] clause )?bsd (?:[0234] clause )?(?:style )?licen[sc]e", "(?:new|revised|modified|simplified) bsd(?: licen[sc]e)?"],
        ["bsd [234] clause(?: patent| clear)?", "0bsd"], ["opensource org licenses? bsd"],
        ["redistribution and use in source and binary forms with or without modification are permitted"],
    ),
    "isc": (
        ["isc licen[sc]e"], ["isc"], ["opensource org licenses? isc"],
        ["permission to use copy modify and or distribute this software for any purpose with or without fee"],
    ),
    "mpl": (
        ["mozilla public licen[sc]e(?: version)?(?: v?[12])?(?: [01])?", "mpl 2 0"], ["mpl (?:1 0|1 1|2 0)"],
        ["mozilla org mpl"], ["this source code form is subject to the terms"],
    ),
    "epl": (
        ["eclipse public licen[sc]e(?: version)?(?: v?[12])?(?: 0)?"], ["epl [12] 0"], ["eclipse org legal epl"],
        ["this program and the accompanying materials are made available under"],
    ),
    "cddl": (
        ["common development and distribution licen[sc]e(?: version)?(?: 1 [01])?"], ["cddl 1 [01]"],
        ["opensource org licenses? cddl"], ["contents of this file are subject to the terms of the common development"],
    ),
    "cpl": (["common public licen[sc]e(?: version)?(?: 1 0)?"], ["cpl 1 0"], ["opensource org licenses? cpl"], []),
    "eupl": (["european union public licen[sc]e(?: v(?:ersion)?)?(?: 1 [012])?"], ["eupl 1 [012]"], ["joinup ec europa eu .{0,40}eupl"], []),
    "artistic": (["(?:perl )?artistic licen[sc]e(?: [12] 0)?"], ["artistic [12] 0"], ["opensource org licenses? artistic"], []),
    "zlib": (
        ["zlib(?: libpng)? licen[sc]e"], ["zlib"], ["opensource org licenses? zlib"],
        ["this software is provided as is without any express or implied warranty in no event will the authors"],
    ),
    "boost": (["boost software licen[sc]e(?: version)?(?: 1 0)?"], ["bsl 1 0"], ["boost org license"], []),
    "unlicense": (
        ["the unlicense"], ["unlicense"], ["unlicense org"],
        ["free and unencumbered software released into the public domain"],
    ),
    "wtfpl": (["do what the f[a-z]* you want to public licen[sc]e", "wtfpl licen[sc]e"], ["wtfpl"], ["wtfpl net"], []),
    "python": (["python software foundation licen[sc]e(?: version)?(?: 2)?", "psf licen[sc]e"], ["python 2 0", "psf 2 0"], ["docs python org .{0,20}license"], []),
    "php": (["php licen[sc]e(?: version)?(?: 3 0[01]?)?"], ["php 3 0[01]?"], ["php net license"], []),
    "postgresql": (["postgresql licen[sc]e"], ["postgresql"], ["postgresql org about licen[sc]e"], []),
    "openssl": (["openssl licen[sc]e"], ["openssl"], ["openssl org source license"], []),
    "ofl": (["(?:sil )?open font licen[sc]e(?: version)?(?: 1 [01])?"], ["ofl 1 [01]"], ["scripts sil org ofl"], []),
    "ms-pl": (["microsoft public licen[sc]e"], ["ms pl"], ["opensource org licenses? ms pl"], []),
    "ms-rl": (["microsoft reciprocal licen[sc]e"], ["ms rl"], ["opensource org licenses? ms rl"], []),
    "afl": (["academic free licen[sc]e(?: version)?(?: [123] [012])?"], ["afl [123] [012]"], ["opensource org licenses? afl"], []),
    "osl": (["open software licen[sc]e(?: version)?(?: [123] [01])?"], ["osl [123] [01]"], ["opensource org licenses? osl"], []),
    "odbl": (["open (?:data commons open )?database licen[sc]e"], ["odbl 1 0"], ["opendatacommons org licenses odbl"], []),
    "odc-by": (["open data commons attribution licen[sc]e"], ["odc by 1 0"], ["opendatacommons org licenses by"], []),
    "pddl": (["public domain dedication and licen[sc]e"], ["pddl 1 0"], ["opendatacommons org licenses pddl"], []),
    "cc0": (["cc0(?: 1 0)?(?: universal)?", "creative commons zero"], ["cc0 1 0"], ["creativecommons org publicdomain zero"], []),
    "cc-by-nc-nd": (
        ["cc by nc nd(?: [1234] [05])?", "creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1234] [05])?"],
        ["cc by nc nd [1234] [05]"], ["creativecommons org licenses by nc nd"], [],
    ),
    "cc-by-nc-sa": (
        ["cc by nc sa(?: [1234] [05])?", "creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"],
        ["cc by nc sa [1234] [05]"], ["creativecommons org licenses by nc sa"], [],
    ),
    "cc-by-nc": (
        ["cc by nc(?: [1234] [05])?", "creative commons attribution non ?commercial(?: [1234] [05])?"],
        ["cc by nc [1234] [05]"], ["creativecommons org licenses by nc"], [],
    ),
    "cc-by-nd": (
        ["cc by nd(?: [1234] [05])?", "creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1234] [05])?"],
        ["cc by nd [1234] [05]"], ["creativecommons org licenses by nd"], [],
    ),
    "cc-by-sa": (
        ["cc by sa(?: [1234] [05])?", "creative commons attribution share ?alike(?: [1234] [05])?"],
        ["cc by sa [1234] [05]"], ["creativecommons org licenses by sa"], [],
    ),
    "cc-by": (
        ["cc by(?: [1234] [05])?", "creative commons attribution(?: [1234] [05])?"],
        ["cc by [1234] [05]"], ["creativecommons org licenses by"], [],
    ),
    "openrail": (["(?:creativeml |bigscience )?open ?rail(?: m)?(?: licen[sc]e)?"], ["openrail(?: m)?"], ["licenses ai"], []),
    "bigcode": (["bigcode open ?rail m"], ["bigcode openrail m"], ["huggingface co spaces bigcode"], []),
    "elastic": (["elastic licen[sc]e(?: 2 0)?"], ["elastic 2 0"], ["elastic co licensing"], []),
    "sspl": (["server side public licen[sc]e"], ["sspl 1 0"], ["mongodb com licensing server side"], []),
    "busl": (["business source licen[sc]e(?: 1 1)?"], ["busl 1 1"], ["mariadb com bsl"], []),
    "public-domain": (
        ["(?:in|into|to) the public domain", "public domain mark"], ["public domain"], ["creativecommons org publicdomain mark"],
        ["no copyright reserved"],
    ),
    "proprietary": (
        ["all rights reserved", "proprietary and confidential"], ["licenseref proprietary"], [],
        ["may not be (?:copied|reproduced) (?:or )?(?:distributed )?without (?:prior )?(?:written )?permission"],
    ),
}

#: Kinds of signature in order of priority: how each is framed around what it matches, and how sure it is.
KINDS = [
    ("identifier", "spdx license identifier {}", 0.99),
    ("grant", "(?:licen[sc]ed|released|distributed|available|published|provided|shared) under (?:the )?(?:terms of )?(?:the )?{}", 0.95),
    ("text", "{}", 0.9),
    ("address", "{}", 0.9),
    ("file", "(?:see|in) (?:the )?(?:file )?(?:license|licence|copying) .{{0,30}}{}", 0.8),
    ("name", "{}", 0.6),
]


class Rule(NamedTuple):
    label: str
    priority: int
    sure: float
    keyword: bytes
    pattern: re.Pattern


def keyword_of(expression: str) -> bytes:
    """The longest run of letters that each match must hold: the cheap test before the expression."""
    plain = re.sub(r"\((?:[^()]|\([^()]*\))*\)\??", "|", expression)
    plain = re.sub(r"\[[^]]*\][*?]?|\{[^}]*\}|\.|.\?", "|", plain)
    return max(re.findall(r"[a-z0-9]+", plain), key=len, default="").encode()


def rules() -> list[Rule]:
    """All signatures, ordered by priority and then as the licences are listed."""
    made = []
    for priority, (kind, frame, sure) in enumerate(KINDS):
        for label, (names, identifiers, addresses, phrases) in LICENSES.items():
            for part in {"identifier": identifiers, "text": phrases, "address": addresses}.get(kind, names):
                whole = frame.format(f"(?:{part})")
                made.append(Rule(label, priority, sure, keyword_of(part) or keyword_of(frame), re.compile(rb"(?<= )" + whole.encode() + rb"(?= )")))
    return made
