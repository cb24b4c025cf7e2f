"""Finding licenses in texts by ordered signature rules.

Rules are regular expressions over a text's words, from the most telling (license
identifiers, grants) to bare names. A rule runs only on passages that hold its keyword.
Where detections overlap, one that lies within a detection of an earlier rule is
dropped, so a notice is reported once and not again as a name.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hamsift.functions.arrays import let
from hamsift.llm.privacy import matches

#: Phrases that count wherever their words stand one after another: label, phrase.
PHRASES = {"gpl": "gnu general public license", "apache": "apache license", "cc-by": "cc by", "mit": "mit license"}

#: License names as they are written in running text: label, keyword, pattern over lower-case words.
NAMES = """
agpl             affero                        (?:gnu )?affero general public licen[cs]e
agpl             agpl                          agpl(?:v?3)?
lgpl             lesser general                (?:gnu )?lesser general public licen[cs]e
lgpl             library general               (?:gnu )?library general public licen[cs]e
lgpl             lgpl                          lgpl(?:v?[23])?
gpl              general public                (?:gnu )?general public licen[cs]e
gpl              gpl                           (?:gnu )?gpl(?:v?[23])?
gfdl             free documentation            (?:gnu )?free documentation licen[cs]e
gfdl             gfdl                          gfdl
apache           apache                        apache (?:software |public )?licen[cs]e
apache           apache 2                      apache 2(?: 0)?
mit              mit licen                     mit licen[cs]e
mit              mit style                     mit style licen[cs]e
mit              mit x11                       mit x11 licen[cs]e
mit              expat licen                   expat licen[cs]e
x11              x11 licen                     x11 licen[cs]e
bsd              bsd                           (?:(?:new|modified|simplified|revised|original) )?bsd(?: style)? licen[cs]e
bsd              bsd                           [234] clause bsd(?: licen[cs]e)?
bsd              bsd                           bsd [0234] clause(?: licen[cs]e)?
isc              isc licen                     isc licen[cs]e
mpl              mozilla                       mozilla public licen[cs]e
mpl              mpl 1                         mpl 1 [01]
mpl              mpl 2                         mpl 2 0
epl              eclipse                       eclipse public licen[cs]e
edl              eclipse                       eclipse distribution licen[cs]e
cpl              common public                 common public licen[cs]e
cddl             common development            common development and distribution licen[cs]e
cddl             cddl                          cddl
eupl             european union                european union public licen[cs]e
eupl             eupl                          eupl
cecill           cecill                        cecill(?: [abc])?(?: licen[cs]e)?
artistic         artistic licen                artistic licen[cs]e
perl             terms as perl                 (?:the )?same terms as perl(?: itself)?
python           python software               python software foundation licen[cs]e
psf              psf licen                     psf licen[cs]e
ruby             ruby licen                    ruby licen[cs]e
php              php licen                     php licen[cs]e
zlib             zlib                          zlib(?: libpng)? licen[cs]e
libpng           libpng                        libpng licen[cs]e
openssl          openssl                       openssl licen[cs]e
curl             curl licen                    curl licen[cs]e
boost            boost software                boost software licen[cs]e
ms-pl            microsoft public              microsoft public licen[cs]e
ms-rl            microsoft reciprocal          microsoft reciprocal licen[cs]e
apsl             apple public                  apple public source licen[cs]e
ibm-pl           ibm public                    ibm public licen[cs]e
lpl              lucent public                 lucent public licen[cs]e
npl              netscape public               netscape public licen[cs]e
sissl            sun industry                  sun industry standards source licen[cs]e
spl              sun public                    sun public licen[cs]e
qpl              q public                      q public licen[cs]e
osl              open software                 open software licen[cs]e
afl              academic free                 academic free licen[cs]e
ecl              educational community         educational community licen[cs]e
rpl              reciprocal public             reciprocal public licen[cs]e
upl              universal permissive          universal permissive licen[cs]e
ncsa             ncsa                          (?:university of illinois )?ncsa(?: open source)? licen[cs]e
w3c              w3c                           w3c(?: software(?: notice and)?)? licen[cs]e
unicode          unicode licen                 unicode licen[cs]e
intel            intel open source             intel open source licen[cs]e
nasa             nasa open                     nasa open source agreement
wtfpl            wtfpl                         wtfpl
unlicense        unlicense                     unlicense
beerware         beerware                      beerware(?: licen[cs]e)?
blueoak          blue oak                      blue oak model licen[cs]e
mulan            mulan                         mulan (?:permissive software|psl|public) licen[cs]e
sspl             server side                   server side public licen[cs]e
busl             business source               business source licen[cs]e
elastic          elastic licen                 elastic licen[cs]e
commons-clause   commons clause                commons clause
polyform         polyform                      polyform [a-z]+(?: [a-z]+)? licen[cs]e
openrail         openrail                      (?:creativeml )?openrail(?: m)?(?: licen[cs]e)?
openrail         open rail                     (?:creativeml )?open rail(?: m)?(?: licen[cs]e)?
llama            llama                         llama [0-9 ]*community licen[cs]e
ofl              open font                     (?:sil )?open font licen[cs]e
ufl              ubuntu font                   ubuntu font licen[cs]e
odbl             open database                 open (?:data commons open )?database licen[cs]e
odc-by           open data commons             open data commons attribution licen[cs]e
pddl             public domain dedication      public domain dedication and licen[cs]e
cdla             community data                community data licen[cs]e agreement
ogl              open government               open government licen[cs]e
opl              open publication              open publication licen[cs]e
fal              free art                      free art licen[cs]e
cc0              cc0                           cc0
cc0              cc zero                       cc zero
cc-by-nc-sa      cc by nc sa                   cc by nc sa
cc-by-nc-nd      cc by nc nd                   cc by nc nd
cc-by-nc         cc by nc                      cc by nc
cc-by-nd         cc by nd                      cc by nd
cc-by-sa         cc by sa                      cc by sa
cc-by            cc by                         cc by
cc-by-nc-sa      creative commons              creative commons attribution non ?commercial share ?alike
cc-by-nc-nd      creative commons              creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?
cc-by-nc         creative commons              creative commons attribution non ?commercial
cc-by-nd         creative commons              creative commons attribution no ?deriv(?:ative)?s?(?: works)?
cc-by-sa         creative commons              creative commons attribution share ?alike
cc-by            creative commons              creative commons attribution
cc               creative commons              creative commons licen[cs]e
"""

#: Sentences by which licenses grant or refuse rights: label, keyword, pattern.
GRANTS = """
mit              permission is hereby granted  permission is hereby granted free of charge to any person obtaining a copy
isc              permission to use copy        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
hpnd             permission to use copy        permission to use copy modify and distribute this software and its documentation for any purpose
bsd              redistribution and use        redistribution and use in source and binary forms with or without modification are permitted
bsd              neither the name              neither the name of .{1,80}? nor the names of its contributors may be used to endorse
apache           compliance with the license   you may not use this file except in compliance with the license
gpl              free software                 (?:this program|this file|it) is free software you can redistribute it and or modify it
gpl              without any warranty          distributed in the hope that it will be useful but without any warranty
zlib             as is without                 provided as is without any express or implied warranty in no event will the authors be held liable
mpl              source code form              this source code form is subject to the terms of the mozilla public license
boost            person or organization        permission is hereby granted free of charge to any person or organization obtaining a copy
unlicense        unencumbered                  this is free and unencumbered software released into the public domain
wtfpl            do what the                   do what the f[a-z]* you want to public licen[cs]e
beerware         buy me a beer                 you can buy me a beer in return
ofl              reserved font                 with reserved font name
public-domain    public domain                 (?:released|dedicated|placed|is|are) (?:in|into|to) the public domain
proprietary      all rights reserved           all rights reserved
proprietary      proprietary                   (?:proprietary and confidential|confidential and proprietary)
proprietary      without the prior             may not be (?:copied|reproduced|distributed) .{0,80}?without the prior (?:written )?(?:permission|consent)
non-commercial   non commercial                for non commercial (?:use|purposes) only
non-commercial   noncommercial                 for noncommercial (?:use|purposes) only
"""

#: Identifiers as they follow "SPDX-License-Identifier:", in words: label, pattern.
IDENTIFIERS = """
agpl           agpl 3 0
lgpl           lgpl [23] [01]
gpl            gpl [123] 0
gfdl           gfdl 1 [123]
apache         apache [12] [01]
mit            mit
mit-0          mit 0
bsd            bsd [1234] clause
0bsd           0bsd
isc            isc
mpl            mpl [12] [01]
epl            epl [12] 0
cddl           cddl 1 [01]
eupl           eupl 1 [012]
cecill         cecill [12bc]
artistic       artistic [12] 0
python         python 2 0
psf            psf 2 0
ruby           ruby
php            php 3 0
zlib           zlib
boost          bsl 1 0
busl           busl 1 1
sspl           sspl 1 0
elastic        elastic 2 0
unlicense      unlicense
wtfpl          wtfpl
ncsa           ncsa
upl            upl 1 0
ofl            ofl 1 [01]
odbl           odbl 1 0
odc-by         odc by 1 0
pddl           pddl 1 0
cc0            cc0 1 0
cc-by-nc-sa    cc by nc sa [1234] 0
cc-by-nc-nd    cc by nc nd [1234] 0
cc-by-nc       cc by nc [1234] 0
cc-by-nd       cc by nd [1234] 0
cc-by-sa       cc by sa [1234] 0
cc-by          cc by [1234] 0
"""

_VERSION = r"(?: (?:version |v)?[0-9]+(?: [0-9]+){0,3}(?: or (?:any )?later(?: version)?)?)"
_VERB = "(?:licen[cs]ed|released|distributed|published|available|provided|covered|shared|redistributed|offered)"
#: How names are used, from telling to weak: confidence, pattern around the name.
USES = (
    (0.95, _VERB + " under (?:the )?(?:terms of )?(?:the |an? )?{name}" + _VERSION + "?"),
    (0.8, "{name}" + _VERSION),
    (0.6, "{name}"),
)
#: Words in a passage, and how many on each side are looked at with it: more than a match spans.
PASSAGE_WORDS, MARGIN_WORDS = 512, 64
_HITS = "array<struct<start:int,end:int,rule:int>>"


class Rule(NamedTuple):
    """A pattern over words that runs on passages with ``keyword``. Nothing suppresses a ``base`` rule."""

    label: str
    keyword: str
    pattern: str
    confidence: float
    base: bool = False


def _table(text: str) -> list[list[str]]:
    return [re.split(" {2,}", line) for line in text.strip().splitlines()]


@lru_cache(maxsize=1)
def rules() -> tuple[Rule, ...]:
    """All rules, in their order of priority."""
    identifiers = [Rule(label, "spdx", f"spdx license identifier {name}", 1.0) for label, name in _table(IDENTIFIERS)]
    grants = [Rule(*row, 0.95) for row in _table(GRANTS)]
    uses = [Rule(label, keyword, use.replace("{name}", f"(?:{name})"), confidence) for confidence, use in USES for label, keyword, name in _table(NAMES)]
    return (*identifiers, *grants, *uses, *[Rule(label, phrase, phrase, 0.6, True) for label, phrase in PHRASES.items()])


@lru_cache(maxsize=1)
def gate_words() -> tuple[str, ...]:
    """The few words of which every text with a match holds at least one."""
    names = {"licen" if pattern.endswith("licen[cs]e") else keyword for _, keyword, pattern in _table(NAMES)}
    wanted = {"license identifier", *names, *PHRASES.values(), *[keyword for _, keyword, _ in _table(GRANTS)]}
    return tuple(sorted(word for word in wanted if not any(other in word for other in wanted - {word})))


def words_of(text: Column) -> Column:
    """The text's words in lower case, joined by single spaces: runs of digits, ASCII letters and all other letters and signs beyond ASCII."""
    return F.trim(F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x00-/:-@\[-`{-\x7F]+", " ")))


def word_count(words: Column) -> Column:
    """How many words ``words_of`` gave (bigint)."""
    return F.when(words == "", F.lit(0)).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1).cast("bigint")


def detections(words: Column) -> Column:
    """Array of (start, end, rule) for a text from ``words_of``, by start: word numbers from 0, end exclusive, and the rule's number.

    A detection that lies within one of an earlier rule is left out, unless its rule is a base rule.
    """
    every = rules()
    by_keyword: dict[str, list[dict]] = {}
    for at, rule in enumerate(every):
        by_keyword.setdefault(rule.keyword, []).append({"number": at, "pattern": f"(?<![^ ])(?:{rule.pattern})(?![^ ])"})
    listed = json.dumps([{"keyword": keyword, "rules": group} for keyword, group in by_keyword.items()])
    table = F.from_json(F.lit(listed), "array<struct<keyword:string,rules:array<struct<number:int,pattern:string>>>>")
    gates = F.array(*[F.lit(word) for word in gate_words()])

    def hits(passage: Column, offset: Column) -> Callable[[Column], Column]:
        def of_rule(rule: Column) -> Column:
            def placed(match: Column) -> Column:
                start = offset + F.regexp_count(F.left(passage, match["start"]), F.lit(" "))
                return F.struct(start.alias("start"), (start + F.regexp_count(match["value"], F.lit(" ")) + 1).alias("end"), rule["number"].alias("rule"))

            return F.transform(matches(passage, rule["pattern"]), placed)

        return of_rule

    def telling(found: Column) -> Column:
        def suppressed(one: Column) -> Column:
            return F.exists(found, lambda other: (other["rule"] < one["rule"]) & (other["start"] <= one["start"]) & (other["end"] >= one["end"]))

        return F.filter(found, lambda one: (one["rule"] >= len(every) - len(PHRASES)) | ~suppressed(one))

    def in_passage(split: Column, number: Column) -> Column:
        first = number * PASSAGE_WORDS
        low = F.greatest(first - MARGIN_WORDS, F.lit(0))
        text = F.array_join(F.slice(split, low + 1, first + PASSAGE_WORDS + MARGIN_WORDS - low), " ")

        def scan(passage: Column) -> Column:
            chosen = F.filter(table, lambda group: passage.contains(group["keyword"]))["rules"]
            found = let(F.flatten(F.transform(F.flatten(chosen), hits(passage, low))), telling)
            return F.filter(found, lambda one: (one["start"] >= first) & (one["start"] < first + PASSAGE_WORDS))

        return let(text, scan)

    def in_text(split: Column) -> Column:
        passages = F.sequence(F.lit(0), F.floor((F.size(split) - 1) / PASSAGE_WORDS).cast("int"))
        return F.array_sort(F.flatten(F.transform(passages, lambda number: in_passage(split, number))))

    hinted = F.exists(gates, lambda word: words.contains(word))
    return F.when(hinted, let(F.split(words, " "), in_text)).otherwise(F.array().cast(_HITS))


def base_detections(found: Column) -> Column:
    """Those detections that are places of the fixed ``PHRASES``."""
    return F.filter(found, lambda one: one["rule"] >= len(rules()) - len(PHRASES))


def labels_of(found: Column) -> Column:
    """The distinct labels of detections, sorted and joined by commas."""
    names = F.split(F.lit(",".join(rule.label for rule in rules())), ",")
    return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda one: names[one["rule"]]))), ",")


def confidence(found: Column) -> Column:
    """How sure it is that the text states a license: the confidence of the most telling detection, 0 without any."""
    sure = F.split(F.lit(",".join(str(rule.confidence) for rule in rules())), ",").cast("array<double>")
    return F.coalesce(F.array_max(F.transform(found, lambda one: sure[one["rule"]])), F.lit(0.0))
