"""Signature rules for the licence scan, in priority order.

Each pattern is a Java regular expression applied to normalized text: lowercased words joined by single spaces, so
"GPL-2.0+" becomes "gpl 2 0". Patterns must match whole words, and a rule's keyword must appear in every match.
"""

from __future__ import annotations

from typing import NamedTuple


class Signature(NamedTuple):
    """A licence detection rule. Matches of an ``anchored`` rule are never suppressed and never suppress others."""

    label: str
    keyword: str
    pattern: str
    confidence: float
    anchored: bool = False


LICENSE = "licen[cs]e"
VERSION = "(?:version |ver |v ?)?"
LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the terms of )?(?:the |an? )?"
OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
GPL = f"(?:gnu )?general public {LICENSE} {BY_FSF}{VERSION}"
LGPL = f"(?:gnu )?lesser general public {LICENSE} {BY_FSF}{VERSION}"
AGPL = f"(?:gnu )?affero general public {LICENSE} {BY_FSF}{VERSION}"
OF_THE_LICENSE = f"(?: of the {LICENSE})?"
CC_ATTRIBUTION = "creative commons attribution"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"
CC_VERSION = "(?: [1-4] [05])?"

# These three phrases are always reported, even when a more specific rule overlaps them.
ANCHORS = (
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

# Machine-readable SPDX tags.
SPDX = f"spdx {LICENSE} identifier"
SPDX_TAGS = (
    ("mit-0", "spdx", f"{SPDX} mit 0"),
    ("mit", "spdx", f"{SPDX} mit"),
    ("apache-2.0", "spdx", f"{SPDX} apache 2 0"),
    ("agpl-3.0", "spdx", f"{SPDX} agpl 3 0(?: only| or later)?"),
    ("lgpl-3.0", "spdx", f"{SPDX} lgpl 3 0(?: only| or later)?"),
    ("lgpl-2.1", "spdx", f"{SPDX} lgpl 2 1(?: only| or later)?"),
    ("gpl-3.0-or-later", "spdx", f"{SPDX} gpl 3 0 or later"),
    ("gpl-3.0", "spdx", f"{SPDX} gpl 3 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{SPDX} gpl 2 0 or later"),
    ("gpl-2.0", "spdx", f"{SPDX} gpl 2 0(?: only)?"),
    ("bsd-3-clause", "spdx", f"{SPDX} bsd 3 clause"),
    ("bsd-2-clause", "spdx", f"{SPDX} bsd 2 clause"),
    ("mpl-2.0", "spdx", f"{SPDX} mpl 2 0"),
    ("epl-2.0", "spdx", f"{SPDX} epl 2 0"),
    ("bsl-1.0", "spdx", f"{SPDX} bsl 1 0"),
    ("isc", "spdx", f"{SPDX} isc"),
    ("zlib", "spdx", f"{SPDX} zlib"),
    ("unlicense", "spdx", f"{SPDX} unlicense"),
    ("cc0", "spdx", f"{SPDX} cc0 1 0"),
)

# URLs of licence texts.
CC_URL_PREFIX = "creativecommons org licenses"
LICENSE_URLS = (
    (
        "cc-by-nc-nd",
        "creativecommons",
        f"{CC_URL_PREFIX} by (?:nc nd|nd nc){CC_VERSION}",
    ),
    ("cc-by-nc-sa", "creativecommons", f"{CC_URL_PREFIX} by nc sa{CC_VERSION}"),
    ("cc-by-nc", "creativecommons", f"{CC_URL_PREFIX} by nc{CC_VERSION}"),
    ("cc-by-nd", "creativecommons", f"{CC_URL_PREFIX} by nd{CC_VERSION}"),
    ("cc-by-sa", "creativecommons", f"{CC_URL_PREFIX} by sa{CC_VERSION}"),
    ("cc-by", "creativecommons", f"{CC_URL_PREFIX} by{CC_VERSION}"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org publicdomain mark(?: 1 0)?",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl(?: 3 0)?"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("bsd-3-clause", "opensource", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource", "opensource org licenses? bsd 2 clause"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("ofl", "sil", "scripts sil org ofl"),
)

# Sentences from the licence texts themselves.
LICENSE_PHRASES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "apache-2.0",
        "compliance",
        f"you may not use this file except in compliance with the {LICENSE}",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "may (?:not )?be used to endorse or promote products derived from this software",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms(?: with or without modification)?",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "isc",
        "fee",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "postgresql",
        "agreement",
        "without fee and without a written agreement is hereby granted",
    ),
    ("cc0", "waived", "has waived all copyright and related or neighbou?ring rights"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("ofl", "font", "this font software is licensed under the sil open font license"),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
)

# Licence names with a version or variant.
EXACT_NAMES = (
    ("agpl-3.0", "affero", f"{AGPL}3(?: 0)?{OF_THE_LICENSE}(?: {OR_LATER})?"),
    ("lgpl-3.0", "lesser", f"{LGPL}3(?: 0)?{OF_THE_LICENSE}(?: {OR_LATER})?"),
    ("lgpl-2.1", "lesser", f"{LGPL}2 1{OF_THE_LICENSE}(?: {OR_LATER})?"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library general public {LICENSE} {BY_FSF}{VERSION}2{OF_THE_LICENSE}(?: {OR_LATER})?",
    ),
    ("gpl-3.0-or-later", "general", f"{GPL}3(?: 0)?{OF_THE_LICENSE} {OR_LATER}"),
    ("gpl-3.0", "general", f"{GPL}3(?: 0)?"),
    ("gpl-2.0-or-later", "general", f"{GPL}2(?: 0)?{OF_THE_LICENSE} {OR_LATER}"),
    ("gpl-2.0", "general", f"{GPL}2(?: 0)?"),
    ("gpl-1.0", "general", f"{GPL}1(?: 0)?"),
    ("gpl-3.0", "general", f"version 3 of the (?:gnu )?general public {LICENSE}"),
    ("gpl-2.0", "general", f"version 2 of the (?:gnu )?general public {LICENSE}"),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl {VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "(?:gnu )?agplv3"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl {VERSION}3(?: 0)?"),
    ("lgpl-3.0", "lgplv3", "(?:gnu )?lgplv3"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {VERSION}2 1"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2 1"),
    ("gpl-3.0-or-later", "gpl", f"(?:gnu )?gpl {VERSION}3(?: 0)? {OR_LATER}"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {VERSION}3(?: 0)?"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("gpl-2.0-or-later", "gpl", f"(?:gnu )?gpl {VERSION}2(?: 0)? {OR_LATER}"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {VERSION}2(?: 0)?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    (
        "gfdl-1.3",
        "documentation",
        f"(?:gnu )?free documentation {LICENSE} {VERSION}1 3",
    ),
    (
        "gfdl-1.2",
        "documentation",
        f"(?:gnu )?free documentation {LICENSE} {VERSION}1 2",
    ),
    ("apache-2.0", "apache", f"apache (?:software )?{LICENSE} {VERSION}2(?: 0)?"),
    (
        "apache-2.0",
        "apache",
        f"(?:{LICENSED_UNDER}apache {VERSION}2(?: 0)?|apache {VERSION}2(?: 0)? {LICENSE}d?)",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{LICENSE} {VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {LICENSE} {VERSION}2(?: 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla public {LICENSE} {VERSION}1 1"),
    ("mpl-2.0", "mpl", f"mpl {VERSION}2 0"),
    ("epl-2.0", "eclipse", f"eclipse public {LICENSE} {VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {LICENSE} {VERSION}1(?: 0)?"),
    ("eupl-1.2", "eupl", f"eupl {VERSION}1 2"),
    ("eupl-1.1", "eupl", f"eupl {VERSION}1 1"),
    ("cddl", "cddl", f"cddl {VERSION}1 [01]"),
    ("artistic-2.0", "artistic", f"artistic {LICENSE} {VERSION}2(?: 0)?"),
    ("bsl-1.0", "boost", f"boost software {LICENSE}(?: {VERSION}1 0)?"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd {LICENSE})",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {LICENSE}"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE}"),
    ("0bsd", "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {LICENSE})?"),
    ("mit-0", "mit", f"mit (?:no attribution|0 {LICENSE})"),
    ("cc-by-nc-nd", "creative", f"{CC_ATTRIBUTION} {NC} {ND}{CC_VERSION}"),
    ("cc-by-nc-sa", "creative", f"{CC_ATTRIBUTION} {NC} {SA}{CC_VERSION}"),
    ("cc-by-nc", "creative", f"{CC_ATTRIBUTION} {NC}{CC_VERSION}"),
    ("cc-by-nd", "creative", f"{CC_ATTRIBUTION} {ND}{CC_VERSION}"),
    ("cc-by-sa", "creative", f"{CC_ATTRIBUTION} {SA}{CC_VERSION}"),
    ("cc-by", "creative", f"{CC_ATTRIBUTION}{CC_VERSION}"),
    ("cc0", "creative", "creative commons (?:zero|cc0)(?: 1 0)?"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{CC_VERSION}"),
    ("cc-by-sa", "cc", f"cc by sa{CC_VERSION}"),
    ("cc-by", "cc", f"cc by (?:[1-4] [05]|{LICENSE})"),
    (
        "cc0",
        "cc0",
        f"(?:{LICENSED_UNDER}cc0|cc0 (?:1 0|{LICENSE}|universal|public domain))",
    ),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-sa", "partage", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "commerciale", "attribution pas d[ ’]utilisation commerciale"),
    ("cc-by-sa", "atribución", "atribución compartir ?igual"),
    ("cc-by-nc", "atribución", "atribución no ?comercial"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {LICENSE} agreement) permissive",
    ),
    ("cdla-sharing", "sharing", f"(?:cdla|community data {LICENSE} agreement) sharing"),
    ("polyform-noncommercial", "polyform", f"polyform {NC}(?: {LICENSE})?"),
)

# Licence names without a version.
NAMES = (
    ("agpl", "affero", f"(?:gnu )?affero (?:general public {LICENSE}|gpl)"),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) general public {LICENSE}"),
    ("gpl", "general", f"(?:gnu )?general public {LICENSE}"),
    ("agpl", "agpl", f"(?:{LICENSED_UNDER}(?:gnu )?agpl|gnu agpl|agpl {LICENSE}d?)"),
    ("lgpl", "lgpl", f"(?:{LICENSED_UNDER}(?:gnu )?lgpl|gnu lgpl|lgpl {LICENSE}d?)"),
    ("gpl", "gpl", f"(?:{LICENSED_UNDER}(?:gnu )?gpl|gnu gpl|gpl {LICENSE}d?)"),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "licencia", "licencia pública general(?: de gnu| gnu)?"),
    ("gfdl", "documentation", f"gnu free documentation {LICENSE}"),
    (
        "mit",
        "mit",
        f"(?:{LICENSED_UNDER}mit(?: {LICENSE})?|mit {LICENSE}d?|mit style {LICENSE})",
    ),
    (
        "mit",
        "mit",
        "(?:sous licence mit|bajo (?:la )?licencia mit|unter der mit lizenz)",
    ),
    ("mit", "expat", f"expat {LICENSE}"),
    ("x11", "x11", f"x11 {LICENSE}"),
    (
        "apache",
        "apache",
        f"(?:apache (?:software )?{LICENSE}|licen(?:ce|cia) apache|apache lizenz)",
    ),
    (
        "bsd",
        "bsd",
        f"(?:{LICENSED_UNDER}bsd(?: {LICENSE})?|bsd (?:style |like )?{LICENSE}d?)",
    ),
    ("isc", "isc", f"isc {LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {LICENSE}"),
    ("npl", "netscape", f"netscape public {LICENSE}"),
    ("epl", "eclipse", f"eclipse public {LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {LICENSE}"),
    ("cpl", "common", f"common public {LICENSE}"),
    ("cpal", "attribution", f"common public attribution {LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {LICENSE}"),
    ("eupl", "european", f"european union public {LICENSE}"),
    ("ipl", "ibm", f"ibm public {LICENSE}"),
    ("apsl", "apple", f"apple public source {LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {LICENSE}"),
    ("osl", "software", f"open software {LICENSE}"),
    ("afl", "academic", f"academic free {LICENSE}"),
    ("ecl", "educational", f"educational community {LICENSE}"),
    ("upl", "permissive", f"universal permissive {LICENSE}"),
    ("artistic", "artistic", f"(?:{LICENSED_UNDER}|perl )artistic {LICENSE}"),
    ("lppl", "latex", f"latex project public {LICENSE}"),
    ("psf", "python", f"python software foundation {LICENSE}"),
    ("php", "php", f"php {LICENSE} {VERSION}3(?: 01?)?"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("openldap", "openldap", f"openldap public {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("zpl", "zope", f"zope public {LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}(?: agreement)?"),
    ("vim", "vim", f"vim {LICENSE}"),
    ("cecill", "cecill", f"(?:cecill (?:free software )?{LICENSE}|licence cecill)"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    ("blueoak", "oak", f"blue oak model {LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", f"wtfpl(?: {LICENSE})?"),
    ("beerware", "ware", f"beer ware {LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {LICENSE}"),
    ("odbl", "database", f"open database {LICENSE}"),
    ("odbl", "odbl", f"odbl(?: {VERSION}1 0)?"),
    ("odc-by", "commons", f"open data commons attribution {LICENSE}"),
    ("pddl", "dedication", f"public domain dedication and {LICENSE}"),
    ("ogl", "government", f"open government {LICENSE}"),
    ("etalab", "ouverte", "licence ouverte(?: etalab| open licence)"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("opl", "publication", f"open publication {LICENSE}"),
    ("lal", "art", f"(?:free art {LICENSE}|licence art libre)"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE})"),
    ("sspl", "server", f"server side public {LICENSE}"),
    ("busl", "business", f"business source {LICENSE}"),
    ("elastic", "elastic", f"elastic {LICENSE}(?: {VERSION}2 0)?"),
    ("fsl", "functional", f"functional source {LICENSE}"),
    ("commons-clause", "clause", f"commons clause (?:{LICENSE} condition|restriction)"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    ("openrail", "rail", f"open rail (?:m )?{LICENSE}"),
    (
        "creative-commons",
        "creative",
        f"(?:{LICENSED_UNDER}creative commons|creative commons (?:{LICENSE}|lizenz))",
    ),
)

# Rights statements that do not name a licence.
STATEMENTS = (
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain",
        "this (?:work|file|code|text|software|document) is (?:in the )?public domain",
    ),
    (
        "proprietary",
        "proprietary",
        "(?:proprietary and confidential|confidential and proprietary)",
    ),
    ("proprietary", "agreement", f"end user {LICENSE} agreement"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction|distribution)(?: [^ ]+){0,9} prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|work|document) may be reproduced",
    ),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{NC} (?:use|purposes) only",
    ),
    (
        "no-text-mining",
        "mining",
        "rights (?:are )?reserved including those for text and data mining",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r[ée]serv[ée]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

_CONFIDENCE_TIERS = (
    (SPDX_TAGS, 1.0),
    (LICENSE_URLS, 0.95),
    (LICENSE_PHRASES, 0.95),
    (EXACT_NAMES, 0.9),
    (NAMES, 0.8),
    (STATEMENTS, 0.6),
)

SIGNATURES = (
    *(Signature(*rule, confidence=0.8, anchored=True) for rule in ANCHORS),
    *(
        Signature(*rule, confidence)
        for rules, confidence in _CONFIDENCE_TIERS
        for rule in rules
    ),
)
