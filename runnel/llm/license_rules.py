"""Licence signatures: which names each licence goes by, and the forms a notice takes.

Patterns match canonical text: lower-case words parted by single spaces, so `2.0` reads `2 0` and
`CC BY-NC` reads `cc by nc`.
"""

from __future__ import annotations

from typing import NamedTuple

# label | keyword that must occur | pattern of the licence's name, most specific first
LICENSES = """
agpl-3.0      | affero        | (?:gnu )?affero general public licen[cs]e(?: v| version)? ?3(?: 0)?
agpl-3.0      | agpl          | (?:gnu )?agpl ?v? ?3(?: 0)?
agpl          | affero        | (?:gnu )?affero general public licen[cs]e
lgpl-3.0      | lesser        | (?:gnu )?lesser general public licen[cs]e(?: v| version)? ?3(?: 0)?
lgpl-3.0      | lgpl          | (?:gnu )?lgpl ?v? ?3(?: 0)?
lgpl-2.1      | lesser        | (?:gnu )?lesser general public licen[cs]e(?: v| version)? ?2 1
lgpl-2.1      | lgpl          | (?:gnu )?lgpl ?v? ?2 1
lgpl-2.0      | library       | (?:gnu )?library general public licen[cs]e(?: v| version)? ?2(?: 0)?
lgpl          | lesser        | (?:gnu )?lesser general public licen[cs]e
lgpl          | lgpl          | (?:gnu )?lgpl
gpl-3.0       | general       | gnu general public licen[cs]e(?: v| version)? ?3(?: 0)?
gpl-3.0       | gpl           | (?:gnu )?gpl ?v? ?3(?: 0)?
gpl-2.0       | general       | gnu general public licen[cs]e(?: v| version)? ?2(?: 0)?
gpl-2.0       | gpl           | (?:gnu )?gpl ?v? ?2(?: 0)?
gpl-1.0       | general       | gnu general public licen[cs]e(?: v| version)? ?1(?: 0)?
gpl           | general       | (?:gnu )?general public licen[cs]e
gpl           | gpl           | (?:gnu )?gpl
gfdl-1.3      | documentation | (?:gnu )?free documentation licen[cs]e(?: v| version)? ?1 3
gfdl          | documentation | (?:gnu )?free documentation licen[cs]e
apache-2.0    | apache        | apache(?: software)? licen[cs]e(?: v| version)? ?2(?: 0)?
apache-2.0    | apache        | apache 2(?: 0)?(?: licen[cs]e)?
apache-1.1    | apache        | apache(?: software)? licen[cs]e(?: v| version)? ?1 1
apache-1.0    | apache        | apache(?: software)? licen[cs]e(?: v| version)? ?1 0
apache        | apache        | apache(?: software)? licen[cs]e
mit-0         | mit           | mit no attribution(?: licen[cs]e)?
mit           | mit           | mit(?: x11)? licen[cs]e
mit           | expat         | expat licen[cs]e
x11           | x11           | x11 licen[cs]e
bsd-4-clause  | bsd           | (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[cs]e)?
bsd-3-clause  | bsd           | (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[cs]e)?
bsd-2-clause  | bsd           | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[cs]e)?
0bsd          | bsd           | (?:0bsd|zero clause bsd|bsd zero clause)(?: licen[cs]e)?
bsd           | bsd           | bsd(?: style)? licen[cs]e
isc           | isc           | isc licen[cs]e
mpl-2.0       | mozilla       | mozilla public licen[cs]e(?: v| version)? ?2(?: 0)?
mpl-2.0       | mpl           | mpl ?v? ?2(?: 0)?
mpl-1.1       | mozilla       | mozilla public licen[cs]e(?: v| version)? ?1 1
mpl           | mozilla       | mozilla public licen[cs]e
epl-2.0       | eclipse       | eclipse public licen[cs]e(?: v| version)? ?2(?: 0)?
epl-1.0       | eclipse       | eclipse public licen[cs]e(?: v| version)? ?1(?: 0)?
epl           | eclipse       | eclipse public licen[cs]e
cddl-1.1      | distribution  | common development and distribution licen[cs]e(?: v| version)? ?1 1
cddl-1.0      | distribution  | common development and distribution licen[cs]e
eupl-1.2      | european      | european union public licen[cs]e(?: v| version)? ?1 2
eupl          | european      | european union public licen[cs]e
cecill-2.1    | cecill        | cecill(?: licen[cs]e)?(?: v| version)? ?2 1
cecill        | cecill        | cecill(?: [bc])?(?: licen[cs]e)?
cc-by-nc-nd   | cc            | cc by nc nd(?: \\d \\d)?
cc-by-nc-sa   | cc            | cc by nc sa(?: \\d \\d)?
cc-by-nc      | cc            | cc by nc(?: \\d \\d)?
cc-by-nd      | cc            | cc by nd(?: \\d \\d)?
cc-by-sa      | cc            | cc by sa(?: \\d \\d)?
cc-by         | cc            | cc by(?: \\d \\d)?
cc-by-nc-nd   | creative      | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: works)?
cc-by-nc-sa   | creative      | creative commons attribution non ?commercial share ?alike
cc-by-nc      | creative      | creative commons attribution non ?commercial
cc-by-nd      | creative      | creative commons attribution no ?deriv(?:ative)?s(?: works)?
cc-by-sa      | creative      | creative commons attribution share ?alike
cc-by         | creative      | creative commons attribution
cc0-1.0       | cc0           | cc0(?: 1 0)?(?: universal)?
cc0-1.0       | creative      | creative commons zero(?: v?1 0)?(?: universal)?
odbl-1.0      | database      | open (?:data commons open )?database licen[cs]e
odc-by-1.0    | commons       | open data commons attribution licen[cs]e
pddl-1.0      | dedication    | public domain dedication and licen[cs]e
unlicense     | unlicense     | (?:the )?unlicense
wtfpl         | wtfpl         | wtfpl
zlib          | zlib          | zlib(?: libpng)? licen[cs]e
boost-1.0     | boost         | boost software licen[cs]e
artistic-2.0  | artistic      | artistic licen[cs]e(?: v| version)? ?2(?: 0)?
artistic      | artistic      | artistic licen[cs]e
psf-2.0       | python        | python software foundation licen[cs]e
ofl-1.1       | font          | (?:sil )?open font licen[cs]e
ms-pl         | microsoft     | microsoft public licen[cs]e
ncsa          | ncsa          | (?:university of illinois )?ncsa(?: open source)? licen[cs]e
upl-1.0       | universal     | universal permissive licen[cs]e
sspl-1.0      | server        | server side public licen[cs]e
busl-1.1      | business      | business source licen[cs]e
elastic-2.0   | elastic       | elastic licen[cs]e
postgresql    | postgresql    | postgresql licen[cs]e
ruby          | ruby          | ruby licen[cs]e
php-3.01      | php           | php licen[cs]e
vim           | vim           | vim licen[cs]e
openssl       | openssl       | openssl licen[cs]e
"""

# level | confidence | pattern around the name; a lower level overrules a higher one
FORMS = """
0 | 1.0 | spdx licen[cs]e identifier {name}
1 | 0.9 | (?:licen[cs]ed|released|distributed|published|available|provided|covered) (?:under|by)(?: the)?(?: terms of(?: the)?)? {name}
2 | 0.6 | {name}
"""

# Every name above, in any of its forms, holds one of these; texts without them are not scanned.
MARKS = ("licen", "spdx", "gpl", "cc by", "cc0", "creative commons", "apache 2", "mpl", "bsd", "cecill", "wtfpl",
         "mit no attribution", "ncsa")


class Rule(NamedTuple):
    """One ordered signature: the first rules are the most specific of their level."""

    rule: int
    level: int
    label: str
    keyword: str
    confidence: float
    pattern: str


def _cells(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]


def signature_rules() -> list[Rule]:
    """SPDX identifiers as they are, then every licence name in every form, in order of level and then of the table."""
    rules = []
    for label in dict.fromkeys(label for label, *_ in _cells(LICENSES)):
        words = label.replace("-", " ").replace(".", " ")
        rules.append(Rule(len(rules), 0, label, "spdx", 1.0, f"(?<= )(?:spdx licen[cs]e identifier {words})(?= )"))
    for level, confidence, form in _cells(FORMS):
        for label, keyword, name in _cells(LICENSES):
            pattern = f"(?<= )(?:{form.format(name=name)})(?= )"
            rules.append(Rule(len(rules), int(level), label, keyword, float(confidence), pattern))
    return rules
