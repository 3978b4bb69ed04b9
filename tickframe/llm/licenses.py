"""License notices in texts: ordered signature rules over words, with overlapping finds resolved.

Every license has a hand-written pattern for its name and, where it has them,
for its identifier and address. Each makes several rules, from a machine-
readable tag down to the bare name, so a few dozen licenses give hundreds of
rules. A rule's pattern runs only where one of its keywords occurs. Of two
finds, one inside the other, the one of the better rule stays, or the longer
one if their rules are equally good.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from tickframe.llm.text import utf8

#: Letters A to Z in lower case; digits, other letters and all bytes beyond ASCII stay; the rest parts words.
_WORD_BYTES = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()

#: Label: keywords of which one must occur, and patterns of the name, the identifier and the address, in words.
LICENSES: dict[str, tuple[tuple[str, ...], str, str | None, str | None]] = {
    "0bsd": (("0bsd", "zero clause bsd"), r"(0bsd|zero clause bsd)( licen[sc]e)?", "0bsd", None),
    "afl-3": (("academic free", "afl 3"), r"(academic free licen[sc]e|afl) (v|version )?3( 0)?", "afl 3 0", None),
    "apache-1.1": (("apache",), r"apache (software )?licen[sc]e (v|version )?1 1", "apache 1 1", "apache org licenses license 1 1"),
    "apache-2": (("apache",), r"apache( software)?( licen[sc]e)? (v|version )?2( 0)?( licen[sc]e)?", "apache 2 0", "apache org licenses license 2 0"),
    "apsl-2": (("apple public", "apsl"), r"apple public source licen[sc]e( (v|version )?2( 0)?)?", "apsl 2 0", None),
    "artistic-1": (("artistic",), r"artistic licen[sc]e (v|version )?1( 0)?", "artistic 1 0", None),
    "artistic-2": (("artistic",), r"artistic licen[sc]e (v|version )?2( 0)?", "artistic 2 0", None),
    "beerware": (("beerware", "beer ware"), r"(the )?beer ?ware licen[sc]e", "beerware", None),
    "blueoak-1": (("blue oak", "blueoak"), r"blue oak model licen[sc]e( 1 0 0)?", "blueoak 1 0 0", "blueoakcouncil org license 1 0 0"),
    "bsd": (("bsd",), r"bsd (style )?licen[sc]e", None, None),
    "bsd-2-clause": (("bsd",), r"((2|two) clause|simplified|freebsd) (bsd )?licen[sc]e|bsd (2|two) clause( licen[sc]e)?", "bsd 2 clause", None),
    "bsd-3-clause": (("bsd",), r"((3|three) clause|new|modified|revised) bsd licen[sc]e|bsd (3|three) clause( licen[sc]e)?", "bsd 3 clause", None),
    "bsd-4-clause": (("bsd",), r"((4|four) clause|original) bsd licen[sc]e|bsd (4|four) clause( licen[sc]e)?", "bsd 4 clause", None),
    "bsl-1": (("boost",), r"boost software licen[sc]e( (v|version )?1( 0)?)?", "bsl 1 0", "boost org license 1 0 txt"),
    "busl-1.1": (("business source",), r"business source licen[sc]e( (v|version )?1 1)?", "busl 1 1", None),
    "cc0": (("cc0", "creativecommons", "creative commons"), r"(creative commons )?(cc0|cc zero)( (v|version )?1 0)?( universal)?", "cc0 1 0", "creativecommons org publicdomain zero 1 0"),
    "cddl-1": (("common development", "cddl"), r"common development and distribution licen[sc]e|cddl( (v|version )?1( [01])?)?", "cddl 1 [01]", None),
    "cecill-2": (("cecill",), r"cecill( free software)?( licen[sc]e)?( agreement)?( (v|version )?2( [01])?)?", "cecill 2 [01]", None),
    "cpl-1": (("common public",), r"common public licen[sc]e( (v|version )?1( 0)?)?", "cpl 1 0", None),
    "epl-1": (("eclipse", "epl"), r"(eclipse public licen[sc]e|epl) (v|version )?1( 0)?", "epl 1 0", "eclipse org legal epl v10"),
    "epl-2": (("eclipse", "epl"), r"(eclipse public licen[sc]e|epl) (v|version )?2( 0)?", "epl 2 0", "eclipse org legal epl 2 0"),
    "eupl-1.2": (("european union public", "eupl"), r"(european union public licen[sc]e|eupl)( (v|version )?1 [12])?", "eupl 1 [12]", None),
    "isc": (("isc",), r"isc licen[sc]e", "isc", "opensource org licenses? isc"),
    "mit": (("mit", "expat"), r"(mit|expat)( x11)? licen[sc]e", "mit", "opensource org licenses? mit"),
    "mit-0": (("mit no attribution", "mit 0"), r"mit (no attribution|0)( licen[sc]e)?", "mit 0", None),
    "mpl-1.1": (("mozilla", "mpl"), r"(mozilla public licen[sc]e|mpl) (v|version )?1 1", "mpl 1 1", "mozilla org mpl 1 1"),
    "mpl-2": (("mozilla", "mpl"), r"(mozilla public licen[sc]e|mpl) (v|version )?2( 0)?", "mpl 2 0", "mozilla org mpl 2 0"),
    "ms-pl": (("microsoft public", "ms pl"), r"microsoft public licen[sc]e|ms pl", "ms pl", None),
    "ms-rl": (("microsoft reciprocal", "ms rl"), r"microsoft reciprocal licen[sc]e|ms rl", "ms rl", None),
    "mulan-psl-2": (("mulan",), r"mulan (psl|permissive software licen[sc]e)( (v|version )?2)?", "mulanpsl 2 0", None),
    "ncsa": (("ncsa",), r"(university of illinois )?(open source )?ncsa( open source)? licen[sc]e", "ncsa", None),
    "odbl-1": (("open database", "odbl", "opendatacommons"), r"open (data commons )?(open )?database licen[sc]e|odbl", "odbl 1 0", "opendatacommons org licenses odbl"),
    "odc-by-1": (("open data commons", "odc by", "opendatacommons"), r"open data commons attribution licen[sc]e|odc by", "odc by 1 0", "opendatacommons org licenses by"),
    "ofl-1.1": (("open font", "ofl"), r"(sil )?open font licen[sc]e( (v|version )?1 1)?|sil ofl( 1 1)?", "ofl 1 1", "scripts sil org ofl"),
    "ogl-uk-3": (("open government",), r"open government licen[sc]e( (v|version )?3( 0)?)?", "ogl uk 3 0", None),
    "openrail": (("openrail", "open rail", "responsible ai"), r"(creativeml )?open ?rail( ?(m|d|s))?( licen[sc]e)?|responsible ai licen[sc]e", None, None),
    "openssl": (("openssl",), r"openssl licen[sc]e", "openssl", None),
    "osl-3": (("open software", "osl 3"), r"(open software licen[sc]e|osl) (v|version )?3( 0)?", "osl 3 0", None),
    "pddl-1": (("public domain dedication", "pddl"), r"public domain dedication and licen[sc]e|pddl", "pddl 1 0", "opendatacommons org licenses pddl"),
    "php-3": (("php license", "php licence"), r"php licen[sc]e( (v|version )?3( 01?)?)?", "php 3 01?", None),
    "postgresql": (("postgresql",), r"postgresql licen[sc]e", "postgresql", None),
    "psf-2": (("python software", "psf"), r"(python software foundation|psf) licen[sc]e( agreement)?( (v|version )?2)?", "psf 2 0", None),
    "public-domain": (("public domain",), r"(in|into|to) the public domain", None, None),
    "sspl-1": (("server side public", "sspl"), r"server side public licen[sc]e( (v|version )?1)?|sspl", "sspl 1 0", None),
    "unlicense": (("unlicense",), r"the unlicense|unlicense licen[sc]e", "unlicense", "unlicense org"),
    "upl-1": (("universal permissive",), r"universal permissive licen[sc]e( (v|version )?1( 0)?)?", "upl 1 0", None),
    "vim": (("vim license", "vim licence"), r"vim licen[sc]e", "vim", None),
    "w3c": (("w3c",), r"w3c (software )?(notice and )?licen[sc]e", "w3c", None),
    "wtfpl": (("wtfpl",), r"wtfpl", "wtfpl", "wtfpl net"),
    "zlib": (("zlib",), r"(zlib|zlib libpng) licen[sc]e", "zlib", None),
    "zpl-2": (("zope",), r"zope public licen[sc]e( (v|version )?2( [01])?)?", "zpl 2 [01]", None),
}
#: The licenses of one family differ by version or by their conditions only.
for _label, _name, _short, _versions in (
    ("gpl", "general public", "gpl", "123"), ("lgpl", "(lesser|library) general public", "lgpl", "23"),
    ("agpl", "affero general public", "agpl", "3"), ("gfdl", "free documentation", "gfdl", "1"),
):
    for _v in _versions:
        _name_v = rf"(gnu )?({_name} licen[sc]e|{_short})( {_short})?( (v|version ))?( ?v?){_v}( [0-9])?( or (any )?later( version)?)?"
        LICENSES[f"{_label}-{_v}"] = (("gnu", "general public", "free documentation", _short, f"{_short}v{_v}", f"{_short}{_v}"), _name_v, f"{_short} {_v} [0-9]( only| or later)?", None)
    LICENSES[_label] = (("gnu", "general public", "free documentation"), rf"(gnu )?{_name} licen[sc]e", None, f"gnu org (copyleft|licenses) {_short}")
for _short, _name in (
    ("by", "attribution"), ("by sa", "attribution share ?alike"), ("by nd", "attribution no ?deriv(ative)?s?"),
    ("by nc", "attribution non ?commercial"), ("by nc sa", "attribution non ?commercial share ?alike"),
    ("by nc nd", "attribution non ?commercial no ?deriv(ative)?s?"),
):
    LICENSES[f"cc-{_short.replace(' ', '-')}"] = (
        ("cc by", "creative commons", "creativecommons"),
        rf"(cc {_short}|creative commons {_name})( [1-4] [05])?( international| unported)?( licen[sc]e)?",
        rf"cc {_short} [1-4] [05]", f"creativecommons org licenses {_short}( [1-4] [05])?",
    )

#: Sentences that stand in a license's own text.
SENTENCES = {
    "agpl-3": "remote network interaction use with the gnu general public license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsl-1": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation",
    "gpl": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    "public-domain": "this is free and unencumbered software released into the public domain",
    "zlib": "this software is provided as is without any express or implied warranty in no event will the authors be held liable",
}
GRANT = (
    r"(licen[sc]ed|released|distributed|redistributed|available|published|provided|covered|shared|lizenziert|veröffentlicht|publié|distribué|publicado|distribuido)"
    r"( by [^ ]+)? (under|by|subject to|unter|sous|bajo)( (the|a|an|der|la|le|licence|licencia))*( terms( and conditions)? of( the)?)?"
)


class Rule(NamedTuple):
    """A signature: the lower its ``rank`` the better; ``sure`` is how sure a find is to be a license notice."""

    label: str
    rank: int
    sure: float
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


def _rule(label: str, rank: int, sure: float, keywords: tuple[str, ...], pattern: str) -> Rule:
    return Rule(label, rank, sure, tuple(k.encode() for k in keywords), re.compile(f"(?<= )(?:{pattern})(?= )".encode()))


@cache
def signature_rules() -> dict[bytes, list[tuple[bytes, Rule]]]:
    """All rules with their keywords, by each keyword's first word."""
    rules = []
    for label, (keywords, name, identifier, address) in LICENSES.items():
        if identifier:
            rules.append(_rule(label, 0, 1.0, ("spdx",), f"spdx licen[sc]e identifier {identifier}"))
        if address:
            rules.append(_rule(label, 1, 0.9, (address.split()[0],), address))
        rules.append(_rule(label, 1, 0.95, keywords, f"{GRANT} (?:{name})"))
        rules.append(_rule(label, 2, 0.7, keywords, name))
    rules += [_rule(label, 0, 1.0, (words,), words) for label, words in SENTENCES.items()]
    rules.append(_rule("all-rights-reserved", 3, 0.5, ("all rights reserved",), "all rights reserved"))
    rules.append(_rule("unknown", 3, 0.5, ("licensed under", "licenced under"), "licen[sc]ed under (the |a |an )?([^ ]+ ){1,4}licen[sc]e"))
    gates = defaultdict(list)
    for rule in rules:
        for keyword in rule.keywords:
            gates[keyword.split()[0]].append((keyword, rule))
    return dict(gates)


def resolve(finds: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """The finds ``(start, end, rule)`` that stay, by start: none lies inside another of an equally good or better rule."""
    kept: list[tuple[int, int, Rule]] = []
    for rank in sorted({r.rank for *_, r in finds}):
        # Against better finds: inside one if an end at or after this one belongs to a start at or before it, and the reverse.
        kept.sort(key=lambda f: f[:2])
        starts = [s for s, *_ in kept]
        furthest = list(accumulate((e for _, e, _ in kept), max))
        nearest = list(accumulate((e for _, e, _ in reversed(kept)), min))[::-1]
        reach, new = -1, []
        for start, end, rule in sorted((f for f in finds if f[2].rank == rank), key=lambda f: (f[0], -f[1], f[2].label)):
            before, after = bisect_right(starts, start), bisect_left(starts, start)
            inside = end <= reach or (before and furthest[before - 1] >= end)
            around = after < len(kept) and nearest[after] <= end
            reach = max(reach, end)
            if not inside and not around:
                new.append((start, end, rule))
        kept += new
    return sorted(kept, key=lambda f: f[:2])


def find(parts: list[bytes], words: bytes, rules: dict[bytes, list[tuple[bytes, Rule]]]) -> list[tuple[int, int, Rule]]:
    """What the rules find in ``parts``, and ``words``, the same joined by blanks with one at each end; overlaps resolved."""
    gated = [pair for first in rules.keys() & set(parts) for pair in rules[first]]
    run = {rule for keyword, rule in gated if keyword in words}
    finds = [(m.start(), m.end(), r) for r in run for m in r.pattern.finditer(words)]
    return resolve(finds) if len(finds) > 1 else finds


def _word_numbers(words: bytes, places: list[int]) -> list[int]:
    """The numbers of the words that start at ``places``, which ascend."""
    counts = (words.count(b" ", a, b) for a, b in zip([0, *places], places))
    return [n - 1 for n in accumulate(counts)]


FOUND = (
    "n_words bigint, n_phrases bigint, first_word bigint, last_word bigint, phrase_labels string, labels string, score double, "
    "finds array<struct<label: string, first_word: bigint, n_words: bigint, sure: double>>"
)


def scan(docs: DataFrame, phrases: Mapping[str, str], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """License notices of every row of ``docs``: ``doc_id`` and the columns of ``FOUND``.

    Words are runs of digits, letters and characters beyond ASCII, with A to Z
    in lower case. ``phrases`` maps fixed phrases to labels: all their places are
    counted (``n_phrases``, with the first and last starting word, from 0), and
    their labels always stay. ``labels`` also has those of the signature rules;
    ``finds`` has each rule's place. Labels are distinct, sorted and
    comma-joined. ``score`` is the sureness of the surest find, 1 for a phrase
    and 0 if nothing was found. A null text is an empty one: it has no words,
    null places and empty labels. Repeated rows and null ids stay as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        fixed = [(re.compile(rb"(?<= )(?=%s )" % re.escape(p.encode())), label) for p, label in phrases.items()]
        kinds = pa.schema([pa.field(n, kind) for n, kind in _ARROW])
        for batch in batches:
            rows = []
            for value in batch.column(0):
                parts = (value.as_py() or b"").translate(_WORD_BYTES).split()
                words = b" %s " % b" ".join(parts)
                places = sorted((m.start(), label) for p, label in fixed for m in p.finditer(words))
                ends = _word_numbers(words, [p for p, _ in places[:: len(places) - 1 or 1]])
                finds = find(parts, words, rules)
                numbers = _word_numbers(words, [s for s, *_ in finds])
                own = {label for _, label in places}
                rows.append({
                    "n_words": len(parts), "n_phrases": len(places),
                    "first_word": ends[0] if ends else None, "last_word": ends[-1] if ends else None,
                    "phrase_labels": ",".join(sorted(own)), "labels": ",".join(sorted(own | {r.label for *_, r in finds})),
                    "score": 1.0 if own else max((r.sure for *_, r in finds), default=0.0),
                    "finds": [
                        {"label": r.label, "first_word": n, "n_words": words.count(b" ", s, e) + 1, "sure": r.sure}
                        for n, (s, e, r) in zip(numbers, finds)
                    ],
                })
            found = pa.RecordBatch.from_pylist(rows, schema=kinds)
            yield pa.RecordBatch.from_arrays([batch.column(1), *found.columns], [doc_id, *kinds.names])

    return docs.select(utf8(text), doc_id).mapInArrow(run, f"`{doc_id}` {docs.schema[doc_id].dataType.simpleString()}, {FOUND}")


_ARROW = [
    ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("phrase_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("finds", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("sure", pa.float64())]))),
]
