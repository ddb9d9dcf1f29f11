"""Signature rules for the license scanner.

Patterns run on text normalised to lowercase words separated by single spaces, so ``GPL-3.0``
becomes ``gpl 3 0``. They match whole words. Every match must contain one of the rule's keywords
at the start of a word, or the keyword prefilter could skip it.
"""

from enum import Enum
from typing import NamedTuple


class EvidenceType(Enum):
    """The kind of evidence a rule matches, with its overlap priority and confidence score."""

    DENIAL = 70, 0.0
    TAG = 60, 0.99
    WORDING = 50, 0.95
    LINK = 40, 0.9
    NAME = 30, 0.85
    PHRASE = 20, 0.8
    ACRONYM = 15, 0.6
    HINT = 10, 0.3

    def __init__(self, priority: int, confidence: float) -> None:
        self.priority = priority
        self.confidence = confidence


class Rule(NamedTuple):
    """A regex evaluated only on texts containing one of its keywords. Denials have no label."""

    label: str | None
    evidence: EvidenceType
    keywords: tuple[str, ...]
    pattern: str


def _rules(
    evidence: EvidenceType, *rows: tuple[str | None, str, str]
) -> tuple[Rule, ...]:
    """Build rules from ``(label, keywords, pattern)`` tuples, with ``|``-separated keywords."""
    return tuple(
        Rule(label, evidence, tuple(keywords.split("|")), pattern)
        for label, keywords, pattern in rows
    )


LICENSE = "licen[sc]e"
VERSION_PREFIX = "(?:version |ver |v ?)?"
GPL = f"(?:gnu )?(?:general )?public {LICENSE}"
SPDX = "spdx license identifier"
CC = "creative commons"
CC_LINK = "creativecommons org licenses"
OSI_LINK = "opensource org licenses?"
GNU_LINK = "gnu org (?:licenses|copyleft)(?: old licenses)?"
NC = "non ?commercial"
ND = "no ?deriv(?:s|atives|ative works)"
SA = "share ?alike"

# Statements that name a license only to say that it does not apply.
_DENIAL_RULES = _rules(
    EvidenceType.DENIAL,
    (
        None,
        "not licen",
        r"not licen[sc]ed under(?: \S+){1,6}? (?:licen[sc]e|[al]?gpl\S*)",
    ),
    (None, "not licen", "not licen[sc]ed under (?:the )?(?:mit|cc by(?: nc| nd| sa)*)"),
    (None, "not released", rf"not released under(?: \S+){{1,6}}? {LICENSE}"),
    (None, "not covered", rf"not covered by(?: \S+){{1,6}}? {LICENSE}"),
    (None, "no longer", rf"no longer (?:\S+ )?under(?: \S+){{1,6}}? {LICENSE}"),
    (
        None,
        "compatible|incompatible",
        rf"(?:in)?compatible with the(?: \S+){{1,5}}? {LICENSE}",
    ),
    (None, "compatible|incompatible", r"[al]?gpl\S* (?:in)?compatible"),
    (None, "public domain", "not (?:yet )?in the public domain"),
)

# Machine-readable identifiers and package classifiers.
_TAG_RULES = _rules(
    EvidenceType.TAG,
    ("0bsd", SPDX, f"{SPDX} 0bsd"),
    ("afl", SPDX, rf"{SPDX} afl \d \d"),
    ("agpl", SPDX, f"{SPDX} agpl [13] 0(?: only| or later)?"),
    ("apache", SPDX, f"{SPDX} apache [12] [01]"),
    ("artistic", SPDX, f"{SPDX} artistic [12] 0"),
    ("boost", SPDX, f"{SPDX} bsl 1 0"),
    ("bsd-2-clause", SPDX, f"{SPDX} bsd 2 clause"),
    ("bsd-3-clause", SPDX, f"{SPDX} bsd 3 clause"),
    ("bsd-4-clause", SPDX, f"{SPDX} bsd 4 clause"),
    ("busl", SPDX, f"{SPDX} busl 1 1"),
    ("cc-by", SPDX, rf"{SPDX} cc by \d \d"),
    ("cc-by-nc", SPDX, rf"{SPDX} cc by nc \d \d"),
    ("cc-by-nc-nd", SPDX, rf"{SPDX} cc by nc nd \d \d"),
    ("cc-by-nc-sa", SPDX, rf"{SPDX} cc by nc sa \d \d"),
    ("cc-by-nd", SPDX, rf"{SPDX} cc by nd \d \d"),
    ("cc-by-sa", SPDX, rf"{SPDX} cc by sa \d \d"),
    ("cc0", SPDX, f"{SPDX} cc0 1 0"),
    ("cddl", SPDX, f"{SPDX} cddl 1 [01]"),
    ("epl", SPDX, f"{SPDX} epl [12] 0"),
    ("eupl", SPDX, f"{SPDX} eupl 1 [012]"),
    ("gfdl", SPDX, f"{SPDX} gfdl 1 [123](?: only| or later)?"),
    ("gpl", SPDX, f"{SPDX} gpl [123] 0(?: only| or later)?"),
    ("isc", SPDX, f"{SPDX} isc"),
    ("lgpl", SPDX, f"{SPDX} lgpl [23] [01](?: only| or later)?"),
    ("mit", SPDX, f"{SPDX} mit"),
    ("mit-0", SPDX, f"{SPDX} mit 0"),
    ("mpl", SPDX, f"{SPDX} mpl [12] [01]"),
    ("ms-pl", SPDX, f"{SPDX} ms pl"),
    ("ncsa", SPDX, f"{SPDX} ncsa"),
    ("odbl", SPDX, f"{SPDX} odbl 1 0"),
    ("ofl", SPDX, f"{SPDX} ofl 1 [01]"),
    ("postgresql", SPDX, f"{SPDX} postgresql"),
    ("psf", SPDX, f"{SPDX} (?:psf|python) 2 0"),
    ("sspl", SPDX, f"{SPDX} sspl 1 0"),
    ("unlicense", SPDX, f"{SPDX} unlicense"),
    ("upl", SPDX, f"{SPDX} upl 1 0"),
    ("zlib", SPDX, f"{SPDX} zlib"),
    ("proprietary", SPDX, rf"{SPDX} licenseref (?:\S+ )?(?:proprietary|commercial)"),
    ("apache", "osi approved", "license osi approved apache software license"),
    ("bsd", "osi approved", "license osi approved bsd license"),
    ("mit", "osi approved", "license osi approved mit license"),
    ("proprietary", "proprietary", "license other proprietary license"),
)

# Distinctive sentences from license texts and their standard notices.
_WORDING_RULES = _rules(
    EvidenceType.WORDING,
    (
        "mit",
        "hereby granted",
        "permission is hereby granted free of charge to any person",
    ),
    (
        "mit",
        "substantial portions",
        "shall be included in all copies or substantial portions of",
    ),
    (
        "mit",
        "sublicense",
        "merge publish distribute sublicense and or sell copies of the software",
    ),
    (
        "x11",
        "x consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "apache",
        "in compliance",
        "you may not use this file except in compliance with the license",
    ),
    (
        "apache",
        "apache software",
        "licensed to the apache software foundation asf under one",
    ),
    (
        "apache",
        "use reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache",
        "as is basis",
        "distributed under the license is distributed on an as is basis",
    ),
    (
        "bsd",
        "binary forms",
        "redistribution and use in source and binary forms with or without",
    ),
    (
        "bsd",
        "must retain",
        "redistributions of source code must retain the above copyright",
    ),
    (
        "bsd",
        "must reproduce",
        "redistributions in binary form must reproduce the above copyright",
    ),
    (
        "bsd-3-clause",
        "to endorse",
        r"neither the names? of(?: \S+){1,20}? may be used to endorse",
    ),
    (
        "bsd-3-clause",
        "to endorse",
        "the name of the author may not be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this",
    ),
    (
        "isc",
        "without fee",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "without fee",
        "with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "without fee",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "without fee",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "zlib",
        "plainly marked",
        "altered source versions must be plainly marked as such",
    ),
    (
        "boost",
        "machine executable",
        "solely in the form of machine executable object code",
    ),
    (
        "boost",
        "or organization",
        "free of charge to any person or organization obtaining a copy",
    ),
    ("ncsa", "to deal with", "to deal with the software without restriction"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "cc0",
        "has waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("cc0", "affirmer", "affirmer hereby overtly fully permanently irrevocably and"),
    (
        "beerware",
        "buy me a beer",
        "you think this stuff is worth it you can buy me a beer",
    ),
    ("json", "good not evil", "the software shall be used for good not evil"),
    ("blessing", "a blessing", "in place of a legal notice here is a blessing"),
    (
        "fsfap",
        "without royalty",
        "are permitted in any medium without royalty provided the",
    ),
    (
        "gpl",
        "copyleft",
        "is a free copyleft license for software and other kinds of works the",
    ),
    ("gpl", "no warranty", "comes with absolutely no warranty for details type show w"),
    (
        "agpl",
        "network server",
        "cooperation with the community in the case of network server",
    ),
    (
        "agpl",
        "remote network",
        "remote network interaction use with the gnu general public",
    ),
    (
        "lgpl",
        "combined work",
        "a combined work is a work produced by combining or linking",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "classpath-exception",
        "independent modules",
        "link this library with independent modules",
    ),
    (
        "mpl",
        "source code form",
        "this source code form is subject to the terms of the mozilla",
    ),
    ("mpl", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "the eclipse",
        "materials are made available under the terms of the eclipse",
    ),
    ("cddl", "cddl", "(?:include this )?cddl header (?:start|end|in each file)"),
    ("artistic", "semblance", "maintains some semblance of artistic control over the"),
    ("artistic", "perl itself", "under the same terms as perl itself"),
    (
        "ofl",
        "font software",
        "neither the font software nor any of its individual components",
    ),
    ("ofl", "reserved font", "with reserved font names?"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    ("php", "php software", "this product includes php software"),
    (
        "busl",
        "change date",
        "on the change date in accordance with the business source license",
    ),
    (
        "elastic",
        "managed service",
        "the software to third parties as a hosted or managed service",
    ),
    (
        "commons-clause",
        "right to sell",
        "does not grant to you the right to sell the software",
    ),
    ("ogl", "public sector", "contains public sector information licensed under the"),
    (
        "public-domain",
        "public domain",
        "(?:dedicated|released) (?:in)?to the public domain",
    ),
    ("public-domain", "public domain", "placed in(?:to)? the public domain"),
    (
        "public-domain",
        "public domain",
        "this (?:work|file|code|text) is in the public domain",
    ),
    (
        "public-domain",
        "government",
        "is a work of the (?:u s|united states) government",
    ),
    (
        "proprietary",
        "no part of",
        r"no part of this(?: \S+){1,3}? may be (?:reproduced|copied)",
    ),
    ("proprietary", "unauthori", r"unauthori[sz]ed copying(?: \S+){0,10}? prohibited"),
    ("proprietary", "not sold", "is licen[sc]ed not sold"),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("non-commercial", "commercial|noncommercial", f"for {NC} (?:use|purposes) only"),
    (
        "non-commercial",
        "commercial",
        "not (?:be used )?for commercial (?:use|purposes)",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    ("no-mining", "data mining", r"rights(?: \S+){0,4}? for text and data mining"),
    (
        "no-mining",
        "not be used",
        "not be used (?:to train|for training) (?:ai|machine learning)",
    ),
)

# URLs of license texts.
_LINK_RULES = _rules(
    EvidenceType.LINK,
    ("apache", "apache org", "apache org licenses(?: license [12] [01])?"),
    ("apache", "opensource org", f"{OSI_LINK} apache ?2 0"),
    ("mit", "opensource org", f"{OSI_LINK} mit(?: license)?"),
    ("mit", "mit license", "mit license org"),
    ("bsd", "opensource org", f"{OSI_LINK} bsd license"),
    ("bsd-2-clause", "opensource org", f"{OSI_LINK} bsd 2 clause"),
    ("bsd-3-clause", "opensource org", f"{OSI_LINK} bsd 3 clause"),
    ("isc", "opensource org", f"{OSI_LINK} isc"),
    ("gpl", "gnu org", rf"{GNU_LINK} gpl(?: \d \d)?"),
    ("lgpl", "gnu org", rf"{GNU_LINK} (?:lgpl|lesser)(?: \d \d)?"),
    ("agpl", "gnu org", rf"{GNU_LINK} agpl(?: \d \d)?"),
    ("gfdl", "gnu org", rf"{GNU_LINK} fdl(?: \d \d)?"),
    ("mpl", "mozilla org", r"mozilla org (?:en us )?mpl(?: \d \d)?"),
    ("epl", "eclipse org", "eclipse org legal epl(?: v10| v20| 2 0)?"),
    ("boost", "boost org", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("ofl", "sil org|openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("odbl", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons", "opendatacommons org licenses pddl"),
    ("php", "php net", "php net license"),
    ("lppl", "latex project", "latex project org lppl"),
    ("cecill", "cecill", "cecill info"),
    ("cc-by", "creativecommons", f"{CC_LINK} by"),
    ("cc-by-sa", "creativecommons", f"{CC_LINK} by sa"),
    ("cc-by-nd", "creativecommons", f"{CC_LINK} by nd"),
    ("cc-by-nc", "creativecommons", f"{CC_LINK} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{CC_LINK} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{CC_LINK} by (?:nc nd|nd nc)"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
)

# Full license names. When one name contains another, the longer match takes precedence.
_NAME_RULES = _rules(
    EvidenceType.NAME,
    ("mit", "mit licence", "mit licence"),
    ("mit", "expat", f"(?:mit )?expat {LICENSE}"),
    ("mit", "mit style", f"mit style {LICENSE}"),
    (
        "mit",
        "mit lizenz|licence mit|licencia mit",
        "der mit lizenz|licence mit|licencia mit",
    ),
    ("mit-0", "mit no", f"mit no attribution(?: {LICENSE})?"),
    ("x11", "x11", f"(?:mit )?x11 {LICENSE}"),
    ("apache", "apache", f"apache {LICENSE} {VERSION_PREFIX}[12](?: [01])?"),
    ("apache", "apache", f"apache {VERSION_PREFIX}2(?: 0)? {LICENSE}d?"),
    ("apache", "apache", f"apache (?:software|public) {LICENSE}|apache licence"),
    ("apache", "apache", "apache lizenz|licence apache|licencia apache"),
    (
        "gpl",
        "general public",
        f"(?:gnu )?general public {LICENSE} {VERSION_PREFIX}[123](?: 0)?",
    ),
    ("gpl", "general public", "(?:gnu )?general public licence"),
    ("gpl", "gnu", f"gnu (?:gpl|public {LICENSE})"),
    ("gpl", "publique", "licence publique générale(?: gnu)?"),
    ("gpl", "pública", "licencia pública general(?: de)?(?: gnu)?"),
    ("lgpl", "lesser", f"(?:gnu )?lesser {GPL}(?: {VERSION_PREFIX}[23](?: [01])?)?"),
    (
        "lgpl",
        "library general",
        f"(?:gnu )?library general public {LICENSE}(?: {VERSION_PREFIX}2(?: 0)?)?",
    ),
    ("lgpl", "lesser gpl|gnu lgpl", "(?:gnu )?lesser gpl|gnu lgpl"),
    ("agpl", "affero", f"(?:gnu )?affero {GPL}(?: {VERSION_PREFIX}[13](?: 0)?)?"),
    ("agpl", "affero gpl|gnu agpl", "(?:gnu )?affero gpl|gnu agpl"),
    ("gfdl", "free documentation", f"(?:gnu )?free documentation {LICENSE}"),
    ("gfdl", "freie dokumentation", "gnu lizenz für freie dokumentation"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc runtime", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("bsd", "bsd", f"bsd (?:style |like )?{LICENSE}d?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:(?:2|two) clause bsd|bsd (?:2|two) clause)(?: {LICENSE})?",
    ),
    ("bsd-2-clause", "simplified bsd|freebsd", f"(?:simplified bsd|freebsd) {LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:(?:3|three) clause bsd|bsd (?:3|three) clause)(?: {LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:(?:4|four) clause bsd|bsd (?:4|four) clause)(?: {LICENSE})?",
    ),
    ("bsd-4-clause", "original bsd", f"original bsd {LICENSE}"),
    ("0bsd", "zero clause", f"(?:zero clause bsd|bsd zero clause)(?: {LICENSE})?"),
    ("isc", "isc licen", f"isc {LICENSE}"),
    ("mpl", "mozilla public", f"mozilla public {LICENSE}"),
    ("npl", "netscape public", f"netscape public {LICENSE}"),
    ("epl", "eclipse public", f"eclipse public {LICENSE}"),
    ("bsd-3-clause", "eclipse distribution", f"eclipse distribution {LICENSE}"),
    ("cpl", "common public", f"common public {LICENSE}"),
    ("cpal", "common public", f"common public attribution {LICENSE}"),
    ("cddl", "common development", f"common development and distribution {LICENSE}"),
    ("eupl", "european union", f"european union public {LICENSE}"),
    (
        "cecill",
        "cecill",
        f"cecill(?: [bc])? (?:free software )?{LICENSE}|licence cecill",
    ),
    (
        "artistic",
        "artistic",
        f"(?:perl |clarified )artistic {LICENSE}|artistic {LICENSE} {VERSION_PREFIX}[12]",
    ),
    ("afl", "academic free", f"academic free {LICENSE}"),
    ("osl", "open software", f"open software {LICENSE}"),
    ("ecl", "educational community", f"educational community {LICENSE}"),
    ("boost", "boost software", f"boost software {LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE}"),
    ("ms-pl", "microsoft public", f"microsoft public {LICENSE}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {LICENSE}"),
    ("apsl", "apple public", f"apple public source {LICENSE}"),
    ("ipl", "ibm public", f"ibm public {LICENSE}"),
    ("qpl", "q public", f"q public {LICENSE}"),
    ("zpl", "zope public", f"zope public {LICENSE}"),
    ("lppl", "latex project", f"latex project public {LICENSE}"),
    ("psf", "python software", f"python software foundation {LICENSE}"),
    ("php", "php licen", f"php {LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE}"),
    ("vim", "vim licen", f"vim {LICENSE}"),
    ("openssl", "openssl", f"openssl {LICENSE}"),
    ("openldap", "openldap", f"openldap public {LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE}"),
    ("ncsa", "ncsa", f"(?:university of illinois )?ncsa open source {LICENSE}"),
    ("upl", "universal permissive", f"universal permissive {LICENSE}"),
    ("blue-oak", "blue oak", f"blue oak model {LICENSE}"),
    ("mulan", "mulan", f"mulan (?:psl|permissive software {LICENSE})"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: notice)?(?: and)?(?: document)? {LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("beerware", "beer", f"beer ?ware {LICENSE}"),
    ("wtfpl", "want to public", rf"do what the \S+ you want to public {LICENSE}"),
    ("ofl", "open font", f"(?:sil )?open font {LICENSE}"),
    ("sspl", "server side", f"server side public {LICENSE}"),
    ("busl", "business source", f"business source {LICENSE}"),
    ("fsl", "functional source", f"functional source {LICENSE}"),
    ("elastic", "elastic licen", f"elastic {LICENSE}"),
    ("commons-clause", "commons clause", f"commons clause(?: {LICENSE} condition)?"),
    (
        "polyform",
        "polyform",
        f"polyform (?:{NC}|shield|strict|perimeter|small business)",
    ),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE}"),
    (
        "rail",
        "responsible ai|creativeml",
        f"responsible ai {LICENSE}|creativeml open ?rail",
    ),
    ("odbl", "open database", f"(?:open data commons )?open database {LICENSE}"),
    ("odc-by", "open data commons", f"open data commons attribution {LICENSE}"),
    ("pddl", "domain dedication", f"public domain dedication (?:and )?{LICENSE}"),
    ("cdla", "community data", f"community data {LICENSE} agreement"),
    ("ogl", "open government", f"open government {LICENSE}"),
    ("etalab", "licence ouverte", "licence ouverte"),
    ("dl-de", "datenlizenz", "datenlizenz deutschland"),
    ("opl", "open publication", f"open publication {LICENSE}"),
    ("free-art", "free art|art libre", f"free art {LICENSE}|licence art libre"),
    ("cc-by", CC, f"{CC} (?:attribution|by)"),
    ("cc-by-sa", CC, f"{CC} (?:attribution {SA}|by sa)"),
    ("cc-by-nd", CC, f"{CC} (?:attribution {ND}|by nd)"),
    ("cc-by-nc", CC, f"{CC} (?:attribution {NC}|by nc)"),
    ("cc-by-nc-sa", CC, f"{CC} (?:attribution {NC} {SA}|by nc sa)"),
    ("cc-by-nc-nd", CC, f"{CC} (?:attribution {NC} {ND}|by nc nd)"),
    ("cc-by", CC, f"{CC} (?:namensnennung|atribución|reconocimiento|paternité)"),
    ("cc-by-sa", CC, f"{CC} namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by-sa", CC, f"{CC} attribution partage dans les mêmes conditions"),
    ("cc-by-sa", CC, f"{CC} (?:atribución|reconocimiento) compartir ?igual"),
    ("cc-by-nc", CC, f"{CC} namensnennung nicht ?kommerziell"),
    ("cc-by-nc", CC, f"{CC} attribution pas d[ ’]utilisation commerciale"),
    ("cc-by-nc", CC, f"{CC} (?:atribución|reconocimiento) no ?comercial"),
    ("cc0", CC, f"{CC} (?:zero|cc0)"),
    ("cc0", "cc0", "cc0 1 0(?: universal)?(?: public domain dedication)?"),
    ("cc-by", "cc by", f"cc by (?:[1-4] [05]|{LICENSE})"),
    ("cc-by-sa", "cc by", "cc by sa"),
    ("cc-by-nd", "cc by", "cc by nd"),
    ("cc-by-nc", "cc by", "cc by nc"),
    ("cc-by-nc-sa", "cc by", "cc by nc sa"),
    ("cc-by-nc-nd", "cc by", "cc by nc nd"),
    ("proprietary", "end user", f"end user {LICENSE} agreement"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits", "tous droits r[ée]serv[ée]s"),
    ("all-rights-reserved", "derechos", "todos los derechos reservados"),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "diritti", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
)

# Generic phrases for the three most common license families.
_PHRASE_RULES = _rules(
    EvidenceType.PHRASE,
    ("mit", "mit license", "mit license"),
    ("apache", "apache license", "apache license"),
    ("gpl", "general public license", "general public license"),
)

_ACRONYM_RULES = _rules(
    EvidenceType.ACRONYM,
    ("gpl", "gpl", "gpl(?:v?[123])?"),
    ("lgpl", "lgpl", "lgpl(?:v?[23])?"),
    ("agpl", "agpl", "agpl(?:v?[13])?"),
    ("gfdl", "gfdl|gnu fdl", "gfdl|gnu fdl"),
    ("apache", "apache 2|apache v2", "apache v?2 0"),
    ("mpl", "mpl", f"mpl ?{VERSION_PREFIX}[12](?: [01])?"),
    ("epl", "epl", f"epl ?{VERSION_PREFIX}[12] 0"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("sspl", "sspl", "sspl(?:v1)?"),
    ("lppl", "lppl", "lppl"),
    ("odbl", "odbl", "odbl"),
    ("odc-by", "odc by", "odc by"),
    ("ofl", "sil ofl|ofl 1", "sil ofl|ofl 1 1"),
    ("cc0", "cc0", "cc0"),
    ("0bsd", "0bsd", "0bsd"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("rail", "openrail", "openrail"),
    ("proprietary", "eula", "(?:this|the) eula"),
)

# Indicators that license terms apply, without identifying a specific license.
_HINT_RULES = _rules(
    EvidenceType.HINT,
    ("copyright", "copyright", r"copyright (?:c |© ?)?(?:19|20)\d\d"),
    ("copyright", "©", r"© ?(?:19|20)\d\d"),
    ("creative-commons", CC, f"{CC}(?: {LICENSE})?"),
    ("creative-commons", "some rights", "some rights reserved"),
    (
        "unspecified",
        "licen",
        f"see (?:the )?(?:file )?{LICENSE}(?: txt| md)?(?: file)? for",
    ),
    ("unspecified", "licen", f"(?:found|included) in the {LICENSE}(?: txt| md)? file"),
    ("unspecified", "dual licen", f"dual {LICENSE}d"),
    ("unspecified", "with permission", "(?:reprinted|reproduced|used) with permission"),
)

RULES = (
    _DENIAL_RULES
    + _TAG_RULES
    + _WORDING_RULES
    + _LINK_RULES
    + _NAME_RULES
    + _PHRASE_RULES
    + _ACRONYM_RULES
    + _HINT_RULES
)
