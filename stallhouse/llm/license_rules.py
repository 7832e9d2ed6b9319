"""Rules for detecting licenses and rights notices.

Patterns are matched against normalized text: lowercase words joined by single spaces, with all ASCII punctuation
removed, so ``GPL-3.0`` becomes ``gpl 3 0``. A pattern's first word is its keyword and must be a literal. Patterns match
whole words only, up to ``REACH`` words. The tables are ordered from strongest to weakest evidence, and that order
determines rule priority.
"""

from __future__ import annotations

from typing import NamedTuple

REACH = 24


class Rule(NamedTuple):
    """A detection rule. Matches of an unlabeled rule are not reported, but still suppress the matches they contain."""

    label: str | None
    pattern: str
    confidence: float

    @property
    def keyword(self) -> str:
        return self.pattern.partition(" ")[0]


_L = "licen[cs]e"
_V = "(?:version |ver |v ?)?"
_FSF = "(?: as published by the free software foundation(?: either)?)?"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"

_FALSE_POSITIVES = {
    None: [
        "not (?:yet )?in the public domain",
        "outside (?:of )?the public domain",
        "public domain names?",
        f"not (?:licen[cs]ed|released|distributed) under the (?:gpl|lgpl|agpl|(?:mit|bsd|apache) {_L})",
        "gpl (?:in)?compatible",
        f"mit {_L} plates?",
    ],
}

_IDENTIFIERS_AND_ADDRESSES = {
    "agpl-3.0": [f"spdx {_L} identifier agpl 3 0", "gnu org licenses agpl"],
    "apache-2.0": [
        f"spdx {_L} identifier apache 2 0",
        "apache org licenses license 2 0",
    ],
    "bsd-2-clause": [
        f"spdx {_L} identifier bsd 2 clause",
        "opensource org licenses? bsd 2 clause",
    ],
    "bsd-3-clause": [
        f"spdx {_L} identifier bsd 3 clause",
        "opensource org licenses? bsd 3 clause",
    ],
    "bsl-1.0": [f"spdx {_L} identifier bsl 1 0", "boost org license 1 0"],
    "cc-by": ["creativecommons org licenses by"],
    "cc-by-nc": ["creativecommons org licenses by nc"],
    "cc-by-nc-nd": ["creativecommons org licenses by (?:nc nd|nd nc)"],
    "cc-by-nc-sa": ["creativecommons org licenses by nc sa"],
    "cc-by-nd": ["creativecommons org licenses by nd"],
    "cc-by-sa": ["creativecommons org licenses by sa"],
    "cc0": [f"spdx {_L} identifier cc0", "creativecommons org publicdomain zero"],
    "epl-1.0": [f"spdx {_L} identifier epl 1 0", "eclipse org legal epl v10"],
    "epl-2.0": [f"spdx {_L} identifier epl 2 0", "eclipse org legal epl (?:2 0|v20)"],
    "gfdl": [f"spdx {_L} identifier gfdl", "gnu org (?:licenses|copyleft) fdl"],
    "gpl-2.0": [
        f"spdx {_L} identifier gpl 2 0",
        "gnu org licenses (?:old licenses )?gpl 2 0",
    ],
    "gpl-3.0": [f"spdx {_L} identifier gpl 3 0", "gnu org licenses gpl 3 0"],
    "isc": [f"spdx {_L} identifier isc", "opensource org licenses? isc"],
    "lgpl-2.1": [
        f"spdx {_L} identifier lgpl 2 1",
        "gnu org licenses (?:old licenses )?lgpl 2 1",
    ],
    "lgpl-3.0": [f"spdx {_L} identifier lgpl 3 0", "gnu org licenses lgpl 3 0"],
    "mit": [f"spdx {_L} identifier mit", "opensource org licenses? mit"],
    "mit-0": [f"spdx {_L} identifier mit 0"],
    "mpl-2.0": [f"spdx {_L} identifier mpl 2 0", "mozilla org (?:en us )?mpl 2 0"],
    "odbl": ["opendatacommons org licenses odbl"],
    "odc-by": ["opendatacommons org licenses by"],
    "ofl": [f"spdx {_L} identifier ofl", "sil org ofl"],
    "pddl": ["opendatacommons org licenses pddl"],
    "public-domain": ["creativecommons org publicdomain mark"],
    "unlicense": [f"spdx {_L} identifier unlicense", "unlicense org"],
    "zlib": [f"spdx {_L} identifier zlib"],
}

_LICENCE_WORDING = {
    "apache-2.0": [
        f"licensed to the apache software foundation asf under one or more contributor {_L} agreements",
        f"unless required by applicable law or agreed to in writing software distributed under the {_L}",
    ],
    "beerware": ["buy me a beer in return"],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted"
    ],
    "bsd-3-clause": [
        r"neither the names? of (?:\S+ ){1,8}nor the names of its contributors may be used to endorse"
    ],
    "bsd-4-clause": [
        "advertising materials mentioning features or use of this software must display"
    ],
    "bsl-1.0": [
        "permission is hereby granted free of charge to any person or organization obtaining a copy"
    ],
    "cc0": ["waived all copyright and related or neighbou?ring rights"],
    "gfdl": ["invariant sections (?:with )?no front cover texts"],
    "isc": [
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"
    ],
    "json": ["software shall be used for good not evil"],
    "mit": [
        "permission is hereby granted free of charge to any person obtaining a copy",
        "permission notice shall be included in all copies or substantial portions of the software",
    ],
    "mpl-2.0": ["copy of the mpl was not distributed with this file"],
    "postgresql": [
        "documentation for any purpose without fee and without a written agreement is hereby granted"
    ],
    "unlicense": ["unencumbered software released into the public domain"],
    "zlib": ["altered source versions must be plainly marked as such"],
}

_EXACT_NAMES = {
    "0bsd": ["0bsd", "zero clause bsd", "bsd zero clause"],
    "agpl-3.0": [f"affero general public {_L}{_FSF} {_V}3", f"agpl {_V}3", "agplv3"],
    "apache-1.1": [f"apache (?:software )?{_L} {_V}1 1"],
    "apache-2.0": [
        f"apache (?:software )?{_L} {_V}2",
        f"apache {_V}2(?: 0)? {_L}d?",
        "under (?:the )?apache 2 0",
    ],
    "artistic-2.0": [f"artistic {_L} {_V}2"],
    "bsd-2-clause": [
        "bsd (?:2|two) clause",
        f"2 clause bsd(?: {_L})?",
        f"simplified bsd {_L}",
        f"freebsd {_L}",
    ],
    "bsd-3-clause": [
        "bsd (?:3|three) clause",
        f"3 clause bsd(?: {_L})?",
        f"new bsd {_L}",
        f"modified bsd {_L}",
        f"revised bsd {_L}",
    ],
    "bsd-4-clause": ["bsd (?:4|four) clause", f"original bsd {_L}"],
    "bsl-1.0": [f"boost software {_L}"],
    "busl-1.1": [f"business source {_L}", "busl 1 1"],
    "cc-by": [
        "cc by [1-4] [05]",
        "creative commons (?:attribution|namensnennung|atribución|reconocimiento|paternité)",
    ],
    "cc-by-nc": [
        "cc by nc",
        f"creative commons attribution {_NC}",
        "creative commons namensnennung nicht ?kommerziell",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
        "creative commons attribution pas d[ ’]utilisation commerciale",
    ],
    "cc-by-nc-nd": [
        "cc by nc nd",
        f"creative commons attribution {_NC} {_ND}",
        f"attribution {_NC} {_ND}",
    ],
    "cc-by-nc-sa": [
        "cc by nc sa",
        f"creative commons attribution {_NC} {_SA}",
        f"attribution {_NC} {_SA}",
    ],
    "cc-by-nd": [
        "cc by nd",
        f"creative commons attribution {_ND}",
        "creative commons namensnennung keine ?bearbeitung(?:en)?",
        "creative commons (?:atribución|reconocimiento) sin ?(?:derivadas|obra ?derivada)",
        "creative commons attribution pas de modification",
    ],
    "cc-by-sa": [
        "cc by sa",
        f"creative commons attribution {_SA}",
        f"attribution {_SA} [1-4] [05]",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
        "creative commons attribution partage dans les mêmes conditions",
    ],
    "cc0": [
        "cc0 1 0(?: universal)?(?: public domain dedication)?",
        "cc zero",
        "creative commons (?:zero|cc0)",
    ],
    "cddl": [f"common development and distribution {_L}", "cddl 1 [01]"],
    "cdla-permissive": [f"community data {_L} agreement permissive", "cdla permissive"],
    "cdla-sharing": [f"community data {_L} agreement sharing", "cdla sharing"],
    "dl-de": ["datenlizenz deutschland", "dl de (?:by|zero) 2 0"],
    "elastic-2.0": [f"elastic {_L} {_V}2"],
    "epl-1.0": [f"eclipse public {_L} {_V}1", "epl 1 0"],
    "epl-2.0": [f"eclipse public {_L} {_V}2", "epl 2 0"],
    "etalab": ["licence ouverte", "etalab 2 0"],
    "eupl": [f"european union public {_L}", f"eupl {_V}1 [012]"],
    "free-art": [f"free art {_L}", "licence art libre"],
    "gfdl": [f"gnu free documentation {_L}", "gnu fdl", f"gfdl {_V}1 [123]"],
    "gpl-2.0": [f"general public {_L}{_FSF} {_V}2", f"gpl {_V}2", "gplv2"],
    "gpl-3.0": [f"general public {_L}{_FSF} {_V}3", f"gpl {_V}3", "gplv3"],
    "isc": [f"isc {_L}"],
    "lgpl-2.0": [f"library general public {_L}(?:{_FSF} {_V}2)?"],
    "lgpl-2.1": [
        f"lesser general public {_L}{_FSF} {_V}2(?: 1)?",
        f"lgpl {_V}2 1",
        "lgplv2 1",
    ],
    "lgpl-3.0": [f"lesser general public {_L}{_FSF} {_V}3", f"lgpl {_V}3", "lgplv3"],
    "lppl": [f"latex project public {_L}"],
    "mit": [
        f"mit {_L}d?",
        "mit lizenz",
        f"expat {_L}",
        "license mit",
        "licence mit",
        "licencia mit",
    ],
    "mit-0": ["mit no attribution"],
    "mpl-1.1": [f"mozilla public {_L} {_V}1 1", "mpl 1 1"],
    "mpl-2.0": [f"mozilla public {_L} {_V}2", "mpl 2 0"],
    "ms-pl": [f"microsoft public {_L}"],
    "ms-rl": [f"microsoft reciprocal {_L}"],
    "mulanpsl": [f"mulan (?:psl|permissive software {_L})"],
    "ncsa": [f"ncsa open source {_L}"],
    "odbl": [f"open database {_L}", "odbl"],
    "odc-by": ["open data commons attribution", "odc by"],
    "ofl": [f"open font {_L}", "ofl 1 1"],
    "ogl": [f"open government {_L}"],
    "openrail": ["creativeml open ?rail", "openrail", f"responsible ai {_L}"],
    "osl": [f"open software {_L}", "osl [123] 0"],
    "pddl": [f"public domain dedication and {_L}"],
    "polyform": ["polyform (?:noncommercial|shield|strict|perimeter|small business)"],
    "postgresql": [f"postgresql {_L}"],
    "psf": [f"python software foundation {_L}", f"psf {_L}"],
    "sspl": [f"server side public {_L}", f"sspl {_V}1"],
    "upl": [f"universal permissive {_L}"],
    "wtfpl": ["wtfpl"],
    "zlib": [f"zlib (?:libpng )?{_L}"],
}

_FAMILY_NAMES = {
    "afl": [f"academic free {_L}"],
    "agpl": [f"affero (?:general public {_L}|gpl)", "agpl"],
    "apache": [f"apache (?:software )?{_L}"],
    "artistic": [f"perl artistic {_L}", "same terms as perl itself"],
    "bsd": [f"bsd (?:style )?{_L}d?"],
    "cc-by": ["cc by"],
    "cc0": ["cc0"],
    "cecill": ["cecill"],
    "creative-commons": ["creative commons"],
    "epl": [f"eclipse public {_L}"],
    "gpl": [
        f"general public {_L}",
        "gnu gpl",
        f"gpl {_L}d?",
        "licence publique générale",
        "licencia pública general",
    ],
    "lgpl": [f"lesser (?:general public {_L}|gpl)", "lgpl"],
    "mpl": [f"mozilla public {_L}"],
    "unlicense": ["unlicense"],
}

_NOTICES = {
    "reserved": [
        "all rights reserved",
        "alle rechte vorbehalten",
        "alle rechten voorbehouden",
        "tous droits réservés",
        "todos los derechos reservados",
        "todos os direitos reservados",
        "tutti i diritti (?:sono )?riservati",
        "wszelkie prawa zastrzeżone",
    ],
    "proprietary": [
        "proprietary and confidential",
        "confidential and proprietary",
        r"unauthorized (?:copying|reproduction|distribution) (?:\S+ ){0,8}is (?:strictly )?prohibited",
        r"reproduced (?:\S+ ){0,16}without (?:the )?(?:prior |express )*written (?:permission|consent)",
        f"end user {_L} agreement",
    ],
    "no-mining": [
        "mining (?:is |are )?(?:expressly |strictly )?(?:prohibited|reserved)",
        "not be used (?:to train|for training) (?:any )?(?:ai|artificial intelligence|machine learning)",
        "tdm reservation",
        "noai",
    ],
    "non-commercial": [
        "non commercial (?:use|purposes) only",
        "noncommercial (?:use|purposes) only",
        "not for commercial (?:use|purposes)",
        "personal use only",
    ],
    "public-domain": [
        "public domain",
        "gemeinfrei",
        "domaine public",
        "dominio público",
        "no known copyright",
    ],
    "some-rights-reserved": ["some rights reserved"],
    "copyright": [r"copyright (?:c |© ?)?(?:19|20)\d\d", r"© (?:19|20)\d\d"],
}

RULES = tuple(
    Rule(label, pattern, confidence)
    for table, confidence in (
        (_FALSE_POSITIVES, 0.0),
        (_IDENTIFIERS_AND_ADDRESSES, 1.0),
        (_LICENCE_WORDING, 0.95),
        (_EXACT_NAMES, 0.9),
        (_FAMILY_NAMES, 0.7),
        (_NOTICES, 0.6),
    )
    for label, patterns in table.items()
    for pattern in patterns
)
