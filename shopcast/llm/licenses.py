"""License detection with ordered signature rules.

Texts are reduced to lower-case words.  Every license has full names, and most
have short names and SPDX identifiers; every name gives several rules, one for
each way to refer to a license ("licensed under the ...", "SPDX license
identifier ...", the bare name), with falling priority.  Sentences of the
license texts are rules of their own, for texts that do not name themselves.
That makes many hundred expressions, so a rule is only tried on texts that
hold its rarest word, its keyword.

Detections compete: one that lies inside another of the same or a higher
priority is dropped, so "gnu general public license version 2" inside
"gnu lesser ..." text does not count twice.  A set of base phrases is always
reported, whatever the rules say.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopcast.llm.batches import slices

# Phrases whose places are always counted, and their labels.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label: keyword, then the license's names as expressions over single-spaced lower-case words.
LICENSES = {
    "mit": ("mit", ["mit license", "mit expat license", "mit"]),
    "apache-2": ("apache", ["apache (?:software )?license,? (?:version )?2(?: 0)?", "apache 2(?: 0)?(?! [0-9])"]),
    "apache-1.1": ("apache", ["apache software license version 1 1", "apache 1 1(?! [0-9])"]),
    "gpl-2": ("gnu", ["gnu general public license (?:version |v)2(?: 0)?", "gnu gpl v?2(?: 0)?"]),
    "gpl-3": ("gnu", ["gnu general public license (?:version |v)3(?: 0)?", "gnu gpl v?3(?: 0)?"]),
    "gpl": ("gnu", ["gnu general public license", "gnu gpl"]),
    "lgpl-2.1": ("lesser", ["gnu lesser general public license (?:version |v)2 1"]),
    "lgpl-3": ("lesser", ["gnu lesser general public license (?:version |v)3(?: 0)?"]),
    "lgpl": ("lesser", ["gnu lesser general public license"]),
    "agpl-3": ("affero", ["gnu affero general public license(?: (?:version |v)3(?: 0)?)?"]),
    "gfdl": ("documentation", ["gnu free documentation license(?: version 1 [123])?"]),
    "bsd-2": ("bsd", ["bsd 2 clause(?: license)?", "simplified bsd license", "freebsd license"]),
    "bsd-3": ("bsd", ["bsd 3 clause(?: license)?", "new bsd license", "modified bsd license"]),
    "bsd-4": ("bsd", ["bsd 4 clause(?: license)?", "original bsd license"]),
    "bsd": ("bsd", ["bsd license", "bsd style license"]),
    "isc": ("isc", ["isc license"]),
    "mpl-2": ("mozilla", ["mozilla public license (?:version |v)?2(?: 0)?"]),
    "mpl-1.1": ("mozilla", ["mozilla public license (?:version |v)?1 1"]),
    "epl-1": ("eclipse", ["eclipse public license (?:version |v)?1(?: 0)?"]),
    "epl-2": ("eclipse", ["eclipse public license (?:version |v)?2(?: 0)?"]),
    "cddl": ("distribution", ["common development and distribution license(?: 1 [01])?"]),
    "artistic-2": ("artistic", ["artistic license (?:version |v)?2(?: 0)?"]),
    "artistic-1": ("artistic", ["artistic license(?: (?:version |v)?1(?: 0)?)?"]),
    "unlicense": ("unlicense", ["unlicense"]),
    "wtfpl": ("wtfpl", ["wtfpl"]),
    "zlib": ("zlib", ["zlib license", "zlib libpng license"]),
    "boost-1": ("boost", ["boost software license(?: version 1 0)?"]),
    "postgresql": ("postgresql", ["postgresql license"]),
    "python-2": ("python", ["python software foundation license(?: version 2)?"]),
    "php-3": ("php", ["php license(?: version 3(?: 01?)?)?"]),
    "openssl": ("openssl", ["openssl license"]),
    "ofl-1.1": ("font", ["sil open font license(?: version 1 1)?"]),
    "eupl-1.2": ("european", ["european union public licen[cs]e(?: v?1 2)?"]),
    "odbl": ("database", ["open (?:data commons open )?database license"]),
    "cc0": ("cc0", ["cc0(?: 1 0)?", "creative commons cc0"]),
    "cc-by-nc-nd": ("nd", ["cc by nc nd(?: [234] [05])?"]),
    "cc-by-nc-sa": ("sa", ["cc by nc sa(?: [234] [05])?"]),
    "cc-by-nc": ("nc", ["cc by nc(?: [234] [05])?"]),
    "cc-by-nd": ("nd", ["cc by nd(?: [234] [05])?"]),
    "cc-by-sa": ("sa", ["cc by sa(?: [234] [05])?"]),
    "cc-by": ("cc", ["cc by [1234] [05]", "cc by"]),
    "public-domain": ("domain", ["public domain"]),
    "all-rights-reserved": ("reserved", ["all rights reserved"]),
}
# Long names of the Creative Commons licenses: label, and what follows "attribution".
ATTRIBUTION_TERMS = {
    "cc-by": "", "cc-by-sa": " share ?alike", "cc-by-nc": " non ?commercial", "cc-by-nd": " no ?deriv(?:ative)?s?(?: works)?",
    "cc-by-nc-sa": " non ?commercial share ?alike", "cc-by-nc-nd": " non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}
_ONLY = "(?: only| or later)?"
# Short names and SPDX identifiers: label, keyword and name.
SHORT_NAMES = [
    ("gpl-1", "gpl", f"(?:gnu )?gpl (?:version |v ?)?1(?: 0)?{_ONLY}"),
    ("gpl-2", "gpl", f"(?:gnu )?gpl (?:version |v ?)?2(?: 0)?{_ONLY}"), ("gpl-2", "gplv2", f"(?:gnu )?gplv2(?: 0)?{_ONLY}"),
    ("gpl-2", "gpl2", "gpl2"),
    ("gpl-3", "gpl", f"(?:gnu )?gpl (?:version |v ?)?3(?: 0)?{_ONLY}"), ("gpl-3", "gplv3", f"(?:gnu )?gplv3(?: 0)?{_ONLY}"),
    ("gpl-3", "gpl3", "gpl3"), ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl-2", "lgpl", f"(?:gnu )?lgpl (?:version |v ?)?2(?: 0)?{_ONLY}"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl (?:version |v ?)?2 1{_ONLY}"),
    ("lgpl-2.1", "lgplv2", f"(?:gnu )?lgplv2 1{_ONLY}"), ("lgpl-2", "lgplv2", f"(?:gnu )?lgplv2{_ONLY}"),
    ("lgpl-3", "lgpl", f"(?:gnu )?lgpl (?:version |v ?)?3(?: 0)?{_ONLY}"),
    ("lgpl-3", "lgplv3", f"(?:gnu )?lgplv3(?: 0)?{_ONLY}"), ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl-3", "agpl", f"(?:gnu )?agpl(?: (?:version |v ?)?3(?: 0)?{_ONLY})?"),
    ("agpl-3", "agplv3", f"(?:gnu )?agplv3(?: 0)?{_ONLY}"),
    ("gfdl", "gfdl", f"(?:gnu )?gfdl(?: 1 [123]{_ONLY})?"), ("apache-2", "apachev2", "apachev2"),
    ("mpl-1.1", "mpl", "mpl (?:version |v ?)?1 1"), ("mpl-2", "mpl", "mpl (?:version |v ?)?2(?: 0)?"),
    ("mpl-2", "mplv2", "mplv2(?: 0)?"), ("mpl-2", "mozilla", "mozilla public license v 2 0"),
    ("epl-1", "epl", "epl (?:version |v ?)?1(?: 0)?"), ("epl-2", "epl", "epl (?:version |v ?)?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public license v 1 0"), ("epl-2", "eclipse", "eclipse public license v 2 0"),
    ("isc", "isc", "isc"), ("zlib", "zlib", "zlib"), ("postgresql", "postgresql", "postgresql"),
    ("openssl", "openssl", "openssl"), ("bsd", "bsd", "bsd"), ("bsd-0", "0bsd", "0bsd"), ("boost-1", "bsl", "bsl 1 0"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"), ("artistic-1", "artistic", "artistic 1 0"),
    ("artistic-2", "artistic", "artistic 2 0"), ("python-2", "psf", "psf 2 0"), ("python-2", "python", "python 2 0(?! [0-9])"),
    ("php-3", "php", "php 3 01?(?! [0-9])"), ("ofl-1.1", "ofl", "ofl 1 1"), ("eupl-1.2", "eupl", "eupl 1 2"),
    ("odbl", "odbl", "odbl(?: 1 0)?"), ("ms-pl", "ms", "ms pl"), ("ms-rl", "ms", "ms rl"), ("afl-3", "afl", "afl 3 0"),
    ("osl-3", "osl", "osl 3 0"), ("sspl-1", "sspl", "sspl(?: 1 0)?"), ("busl-1.1", "busl", "busl 1 1"),
    ("cpl-1", "cpl", "cpl 1 0"), ("ncsa", "ncsa", "ncsa"),
]
# Sentences that only the text of a license or its notice holds: label, keyword and words.
SENTENCES = [
    ("mit", "hereby", "permission is hereby granted free of charge"
                      "(?! to any person or organization)(?! to any person obtaining a copy of the font)"),
    ("boost-1", "hereby", "permission is hereby granted free of charge to any person or organization"),
    ("ofl-1.1", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font"),
    ("isc", "hereby", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without"
                      " fee is hereby granted provided that"),
    ("bsd-0", "hereby", "permission to use copy modify and (?:or )?distribute this software for any purpose with or"
                        " without fee is hereby granted(?! provided)"),
    ("postgresql", "hereby", "permission to use copy modify and distribute this software and its documentation for any"
                             " purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("bsd-3", "endorse", "neither the name (?:of )?(?:[^ ]+ ){1,15}?contributors may be used to endorse or promote"),
    ("bsd-4", "advertising", "all advertising materials mentioning features or use of this software"),
    ("apache-2", "compliance", "you may not use this file except in compliance with the license"),
    ("gpl-2", "gnu", "gnu general public license as published by the free software foundation either version 2"),
    ("gpl-3", "gnu", "gnu general public license as published by the free software foundation either version 3"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", "do what the fuck you want to(?: public license)?"),
]
SENTENCE_CERTAINTY = 0.95
# Ways to refer to a license, the most certain first, with the certainty of a detection.
REFERENCES = [
    ("spdx license identifier {}", 1.0),
    ("(?:released|distributed|licensed|available|published|provided) under (?:the )?(?:terms of )?(?:the |an? )?{}", 0.95),
    ("subject to (?:the )?(?:terms of )?(?:the )?{}", 0.9),
    ("under (?:the )?{}", 0.85),
    ("license {}", 0.8),
    ("{} licen[cs]ed?", 0.8),
    ("{}", 0.6),
]
# Names too short or too common to count without one of the references above.
NEEDS_REFERENCE = {"mit", "isc", "zlib", "postgresql", "openssl", "bsd", "ncsa", "ms pl", "ms rl", "cc by"}
# Names that are also versions of a program; things run under those, so they need the word license or licensed,
# or a verb such as released.
PROGRAM_NAMES = {"apache 2(?: 0)?(?! [0-9])", "apache 1 1(?! [0-9])", "php 3 01?(?! [0-9])", "python 2 0(?! [0-9])"}
# Lower-cases A-Z and turns every other ASCII character that is no digit or letter into a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else 32
                    for c in range(256))


@dataclass(frozen=True)
class Signature:
    label: str
    priority: int
    certainty: float
    pattern: re.Pattern


@cache
def signatures() -> dict[bytes, list[Signature]]:
    """All rules in order of priority, by keyword with a space on both sides."""
    out = defaultdict(list)

    def add(label: str, keyword: str, priority: int, certainty: float, words: str) -> None:
        pattern = re.compile(rf"(?<![^ ]){words}(?![^ ])".encode())
        out[f" {keyword} ".encode()].append(Signature(label, priority, certainty, pattern))

    names = [(label, keyword, name) for label, (keyword, full) in LICENSES.items() for name in full] + SHORT_NAMES
    names += [(label, "creative", f"creative commons attribution{terms}(?: [1234] [05])?(?: international| unported| generic)?"
                                  "(?: public)?(?: license)?") for label, terms in ATTRIBUTION_TERMS.items()]
    for label, keyword, words in SENTENCES:
        add(label, keyword, 0, SENTENCE_CERTAINTY, words)
    for priority, (reference, certainty) in enumerate(REFERENCES):
        for label, keyword, name in names:
            if not (reference == "{}" and name in NEEDS_REFERENCE | PROGRAM_NAMES
                    or reference.startswith("under") and name in PROGRAM_NAMES):
                add(label, keyword, priority, certainty, reference.format(f"(?:{name})"))
    return out


def detect(words: bytes) -> list[tuple[int, int, Signature]]:
    """(begin, end, rule) of the detections that no other one contains, in single-spaced words."""
    padded = b" " + words + b" "
    found = [(m.start(), m.end(), rule) for keyword, rules in signatures().items() if keyword in padded
             for rule in rules for m in rule.pattern.finditer(words)]
    found.sort(key=lambda f: (f[0], -f[1], f[2].priority))
    kept: list[tuple[int, int, Signature]] = []
    widest: dict[int, int] = {}
    for begin, end, rule in found:
        if not any(reach >= end and priority <= rule.priority for priority, reach in widest.items()):
            kept.append((begin, end, rule))
        widest[rule.priority] = max(end, widest.get(rule.priority, 0))
    return kept


def scan(text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Word count, base phrase count, first and last base word, base labels, all labels, certainty."""
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    joined, places, base = b" ".join(words), [], set()
    for phrase, label in BASE_PHRASES.items():
        if phrase.encode() in joined:
            at = word = 0
            for found in re.finditer(rf"(?<![^ ]){phrase}(?![^ ])".encode(), joined):
                word, at = word + joined.count(b" ", at, found.start()), found.start()
                places.append(word)
                base.add(label)
    found = detect(joined)
    labels = base | {rule.label for _, _, rule in found}
    score = max([1.0] * bool(base) + [rule.certainty for _, _, rule in found], default=0.0)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), score)


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """License references in every whole text.

    Columns: the id, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (smallest and largest word number where
    one starts, null if none), ``base_labels``, ``labels`` (the rules' too) and
    ``score`` (certainty of the best detection, 0 if none).  Labels are
    distinct, sorted and joined by commas.  A null text counts as empty.
    """
    schema = T.StructType([docs.schema[doc_id], *(T.StructField(n, T.LongType()) for n in
                                                  ("n_words", "n_base", "first_word", "last_word")),
                           T.StructField("base_labels", T.StringType()), T.StructField("labels", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = list(zip(*(scan(t.as_py()) for t in batch.column(1)))) or [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             names=schema.names)

    return docs.select(doc_id, F.col(text)).mapInArrow(run, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License references of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
