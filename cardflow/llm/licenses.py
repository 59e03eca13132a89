"""License detection by ordered signature rules.

A text is scanned only by the rules whose keyword it contains.  Each rule is a
regular expression with a level: declarations outrank grants, which outrank
mere titles.  Rules are made from a table of titles and identifiers, one of short
names ("CC BY-NC", "GPLv3") and one of sentences that license texts begin with,
so a copied license counts even without its title.  Where detections overlap, one that lies inside another of the
same or a better level is dropped, so "Affero General Public License" isn't
also reported as the General Public License.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.llm.landing import landed
from cardflow.llm.text import WORD, lower_ascii, row_key, words

#: Phrases that always count, as consecutive words, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Licenses: label, keyword of the title, title, SPDX identifier.  Titles and
#: identifiers are regular expressions without regard to case; the keyword
#: (lower case) occurs in every match of the title.
LICENSES = [
    ("0bsd", "bsd", r"zero[- ]clause bsd licen[cs]e|bsd zero clause licen[cs]e", r"0BSD"),
    ("afl", "academic", r"academic free licen[cs]e", r"AFL-\d\.\d"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e(?:,? (?:version |v)?\d(?:\.\d)?)?", r"AGPL-\d\.\d(?:-only|-or-later)?"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e", r"Apache-1\.[01]"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[cs]e,? (?:version |v)?2(?:\.0)?", r"Apache-2\.0"),
    ("apsl", "apple", r"apple public source licen[cs]e", r"APSL-\d\.\d"),
    ("artistic", "artistic", r"artistic licen[cs]e", r"Artistic-\d\.\d(?:-Perl|-cl8)?"),
    ("beerware", "beer", r"beer-?ware licen[cs]e", r"Beerware"),
    ("bsd-2-clause", "bsd", r"(?:2|two)[- ]clause bsd licen[cs]e|simplified bsd licen[cs]e", r"BSD-2-Clause"),
    ("bsd-3-clause", "bsd", r"(?:3|three)[- ]clause bsd licen[cs]e|(?:new|revised|modified) bsd licen[cs]e", r"BSD-3-Clause"),
    ("bsd-4-clause", "bsd", r"(?:4|four)[- ]clause bsd licen[cs]e|original bsd licen[cs]e", r"BSD-4-Clause"),
    ("bsd", "bsd", r"bsd(?:[- ]style)? licen[cs]e", r"BSD"),
    ("bsl", "boost", r"boost software licen[cs]e", r"BSL-1\.0"),
    ("busl", "business", r"business source licen[cs]e", r"BUSL-1\.1"),
    ("catosl", "computer associates", r"computer associates trusted open source licen[cs]e", r"CATOSL-1\.1"),
    ("cc-by", "attribution", r"creative commons attribution(?: \d\.\d)?(?: international)? licen[cs]e", r"CC-BY-\d\.\d"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution[- ]noncommercial(?: \d\.\d)?(?: international)? licen[cs]e", r"CC-BY-NC-\d\.\d"),
    ("cc-by-nc-nd", "noderiv", r"creative commons attribution[- ]noncommercial[- ]noderiv\w*(?: \d\.\d)?(?: international)? licen[cs]e", r"CC-BY-NC-ND-\d\.\d"),
    ("cc-by-nc-sa", "sharealike", r"creative commons attribution[- ]noncommercial[- ]sharealike(?: \d\.\d)?(?: international)? licen[cs]e", r"CC-BY-NC-SA-\d\.\d"),
    ("cc-by-nd", "noderiv", r"creative commons attribution[- ]noderiv\w*(?: \d\.\d)?(?: international)? licen[cs]e", r"CC-BY-ND-\d\.\d"),
    ("cc-by-sa", "sharealike", r"creative commons attribution[- ]sharealike(?: \d\.\d)?(?: international)? licen[cs]e", r"CC-BY-SA-\d\.\d"),
    ("cc0", "cc0", r"cc0(?: 1\.0)?(?: universal)? licen[cs]e", r"CC0-1\.0"),
    ("cddl", "common development", r"common development and distribution licen[cs]e", r"CDDL-1\.[01]"),
    ("cecill", "cecill", r"cecill(?:-[abc])? licen[cs]e|licence (?:libre )?cecill", r"CECILL-(?:\d\.\d|[BC])"),
    ("cpal", "common public attribution", r"common public attribution licen[cs]e", r"CPAL-1\.0"),
    ("cpl", "common public", r"common public licen[cs]e", r"CPL-1\.0"),
    ("ecl", "educational", r"educational community licen[cs]e", r"ECL-\d\.\d"),
    ("efl", "eiffel", r"eiffel forum licen[cs]e", r"EFL-\d\.\d"),
    ("elastic", "elastic", r"elastic licen[cs]e", r"Elastic-2\.0"),
    ("epl", "eclipse", r"eclipse public licen[cs]e", r"EPL-\d\.\d"),
    ("eupl", "european union", r"european union public licen[cs]e", r"EUPL-\d\.\d"),
    ("fair", "fair", r"\bfair licen[cs]e", r"Fair"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[cs]e", r"GFDL-\d\.\d(?:-only|-or-later)?"),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", r"GPL-1\.0(?:-only|-or-later)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?general public licen[cs]e,? (?:version |v)2(?:\.0)?", r"GPL-2\.0(?:-only|-or-later|\+)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?general public licen[cs]e,? (?:version |v)3(?:\.0)?", r"GPL-3\.0(?:-only|-or-later|\+)?"),
    ("hpnd", "historical", r"historical permission notice and disclaimer(?: licen[cs]e)?", r"HPND"),
    ("icu", "icu", r"\bicu licen[cs]e", r"ICU"),
    ("ijg", "jpeg", r"independent jpeg group licen[cs]e", r"IJG"),
    ("imatix", "imatix", r"imatix (?:standard function library )?licen[cs]e", r"iMatix"),
    ("ipa", "ipa", r"ipa font licen[cs]e", r"IPA"),
    ("ipl", "ibm", r"ibm public licen[cs]e", r"IPL-1\.0"),
    ("isc", "isc", r"\bisc licen[cs]e", r"ISC"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[cs]e(?:,? (?:version |v)?\d(?:\.\d)?)?", r"LGPL-\d\.\d(?:-only|-or-later|\+)?"),
    ("lpl", "lucent", r"lucent public licen[cs]e", r"LPL-1\.0\d?"),
    ("lppl", "latex", r"latex project public licen[cs]e", r"LPPL-1\.\d[abc]?"),
    ("mit", "mit", r"\bmit licen[cs]e|\bexpat licen[cs]e \(mit\)", r"MIT"),
    ("mit-0", "mit", r"mit no attribution licen[cs]e", r"MIT-0"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", r"MPL-\d\.\d"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e", r"MS-PL"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e", r"MS-RL"),
    ("nasa", "nasa", r"nasa open source agreement(?: licen[cs]e)?", r"NASA-1\.3"),
    ("ncsa", "illinois", r"university of illinois/?(?:ncsa)? open source licen[cs]e", r"NCSA"),
    ("odbl", "database", r"open (?:data commons open )?database licen[cs]e", r"ODbL-1\.0"),
    ("ofl", "font", r"(?:sil )?open font licen[cs]e", r"OFL-1\.[01]"),
    ("openssl", "openssl", r"openssl licen[cs]e", r"OpenSSL"),
    ("osl", "open software", r"open software licen[cs]e", r"OSL-\d\.\d"),
    ("php", "php", r"\bphp licen[cs]e", r"PHP-3\.0\d?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"PostgreSQL"),
    ("psf", "python", r"python software foundation licen[cs]e", r"PSF-2\.0"),
    ("psf", "psf", r"\bpsf licen[cs]e", r"Python-2\.0"),
    ("qpl", "q public", r"\bq public licen[cs]e", r"QPL-1\.0"),
    ("ruby", "ruby", r"\bruby licen[cs]e", r"Ruby"),
    ("sspl", "server side", r"server side public licen[cs]e", r"SSPL-1\.0"),
    ("unlicense", "unlicense", r"\bthe unlicense\b", r"Unlicense"),
    ("upl", "universal permissive", r"universal permissive licen[cs]e", r"UPL-1\.0"),
    ("vim", "vim", r"\bvim licen[cs]e", r"Vim"),
    ("wtfpl", "what the", r"do what the \w+ you want to public licen[cs]e", r"WTFPL"),
    ("x11", "x11", r"\bx11 licen[cs]e", r"X11"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e", r"Zlib"),
    ("zpl", "zope", r"zope public licen[cs]e", r"ZPL-\d\.\d"),
]

#: Conditions of the Creative Commons licenses as they follow "BY" or "Attribution".
_NC, _ND, _SA = r"[- ](?:nc|non-?commercial)", r"[- ](?:nd|no-?deriv\w*)", r"[- ]sa\b|[- ]share-?alike"
CC_TERMS = {
    "cc-by": "", "cc-by-nc": _NC, "cc-by-nc-nd": _NC + _ND, "cc-by-nc-sa": f"{_NC}(?:{_SA})", "cc-by-nd": _ND, "cc-by-sa": f"(?:{_SA})",
}
_LATER = r"(?: or later|-or-later|-only|\+)?"

#: Short names that mean the license wherever they stand: label, keyword, name.
SHORT_NAMES = [
    *(
        (label, keyword, rf"{start}{terms}(?:[- ]v?\d(?:\.\d)?)?\b")
        for keyword, start in (
            ("cc", r"\bcc[- ]by"),
            ("creative commons", r"creative commons attribution"),
            ("creativecommons", r"creativecommons\.org/licenses/by"),
        )
        for label, terms in CC_TERMS.items()
    ),
    ("cc0", "cc0", r"\bcc0\b(?: 1\.0)?"),
    ("cc0", "creative commons zero", r"\bcreative commons zero\b"),
    ("mit", "mit/x11", r"\bmit/x11\b"),
    ("mit", "mit", r"\bmit(?=(?:/| or | and )apache\b)|(?<=apache-2\.0/)mit\b"),
    ("gpl", "gpl", r"\b(?:gnu )?gpl(?:v1)?\b"),
    *(
        (f"gpl-{n}.0", "gpl", rf"\b(?:gnu )?gpl,?[- ]?(?:version |v\.? ?)?{n}(?:\.0)?(?!\.?\d){_LATER}")
        for n in (2, 3)
    ),
    *((name, name, rf"\b(?:gnu )?{name}(?:,?[- ]?(?:version |v\.? ?)?\d(?:\.\d)?{_LATER}|\b)") for name in ("lgpl", "agpl")),
    *(
        (f"bsd-{n}-clause", "bsd", rf"\bbsd[- ](?:{n}|{word})[- ]clause\b|\b(?:{n}|{word})[- ]clause bsd\b")
        for n, word in ((2, "two"), (3, "three"), (4, "four"))
    ),
    ("apache-2.0", "apache", r"\bapache-2\.0\b"),
]

#: These labels' identifiers are also names of software or common words.
AMBIGUOUS = {"elastic", "fair", "icu", "ipa", "isc", "openssl", "php", "postgresql", "psf", "ruby", "vim", "x11"}

_FREE = r"permission is hereby granted, free of charge"
_BSD = r"redistribution and use in source and binary forms"
_USE = r"permission to use, copy, modify,? (?:and/or |and )?distribute"
_NOTICE = r"gnu general public license as published by the free software foundation[,;:]? (?:either )?version"

#: Sentences of the licenses themselves: label, keyword, sentence.  Of those that
#: begin alike, the longest match tells which license it is.
SENTENCES = [
    ("mit", "hereby", _FREE),
    ("mit-0", "hereby", _FREE + r"[\s\S]{0,500}?furnished to do so\."),
    ("icu", "hereby", _FREE + r"[\s\S]{0,500}?furnished to do so, provided that"),
    ("ncsa", "hereby", _FREE + r"[\s\S]{0,300}?to deal with the software"),
    ("ofl", "hereby", _FREE + r"[\s\S]{0,80}?copy of the font software"),
    ("bsl", "hereby", _FREE + r", to any person or organi[sz]ation"),
    ("bsd-4-clause", "redistribution", _BSD + r"[\s\S]{0,900}?all advertising materials(?:[\s\S]{0,700}?used to endorse or promote)?"),
    ("bsd-3-clause", "redistribution", _BSD + r"[\s\S]{0,900}?used to endorse or promote"),
    ("bsd-2-clause", "redistribution", _BSD + r"[\s\S]{0,900}?provided with the distribution\. this software is provided"),
    ("bsd", "redistribution", _BSD),
    ("isc", "hereby", _USE + r" this software for any purpose with or without fee is hereby granted, provided"),
    ("0bsd", "hereby", _USE + r" this software for any purpose with or without fee is hereby granted\."),
    ("postgresql", "hereby", _USE + r" this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted"),
    ("hpnd", "hereby", _USE + r"(?:,? and sell)? this software and its documentation for any purpose[\s\S]{0,80}?hereby granted"),
    ("zlib", "as-is", r"this software is provided ['‘’\"]as-is['’\"], without any express or implied warranty"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("gpl-2.0", "free software foundation", _NOTICE + r" 2"),
    ("gpl-3.0", "free software foundation", _NOTICE + r" 3"),
]

_TERMS = r"(?:an? |the )?(?:terms of (?:an? |the )?)?"
_OFFERED = rf"(?:released|distributed|available|published) under {_TERMS}"
_LICENSED = rf"licen[cs]ed under {_TERMS}"
_BOUND = rf"(?:subject to|governed by|covered by) {_TERMS}"
_FIELD = r"\blicen[cs]e['\"]?: ?['\"]?"

#: How a license is named: level, confidence, keyword of its own (else the
#: title's), form.  Level 1 is the best.
FORMS = [
    (1, 1.0, "spdx", r"spdx-license-identifier:\s*(?:{spdx})(?![\w.-])"),
    (2, 0.9, None, rf"(?:{_LICENSED}|{_OFFERED})(?:{{title}})"),
    (2, 0.9, None, _BOUND + r"(?:{title})"),
    (3, 0.6, None, r"(?:{title})"),
]
LEVELS = sorted({level for level, *_ in FORMS})
CONFIDENCE = {level: confidence for level, confidence, *_ in FORMS}

#: Every rule's match has one of these or ``_OFFERED``'s first words, and so has every phrase.
ANCHORS = (
    "licen", "spdx", "notice and disclaimer", "open source agreement", "cc by", "cc-by", "cc0", "creative", "gpl", "bsd",
    "apache-2.0", "mit/", "hereby", "redistribution", "as-is", "unencumbered", "free software",
)

#: What may stand between two words: licenses are often wrapped, and set in comments.
GAP = r"(?:[\s*#/;-]+)"


def _wrapped(pattern: str) -> str:
    """Let every space outside brackets match a ``GAP``."""
    return re.sub(r" (?![^\[]*\])", lambda _: GAP, pattern)


def _bare(spdx: str) -> str:
    """An identifier as people write it: "Apache 2.0", "MPLv2"."""
    loose = spdx.replace("-", r"[- ]?v?").replace(r"\.0", r"(?:\.0)?").replace(r"\.\d", r"(?:\.\d)?")
    return rf"(?:{loose})(?![.+-]?\w)"


def signature_rules() -> list[tuple[int, str, str, str]]:
    """All rules in order of precedence: ``level, label, keyword, pattern``."""
    rules = [
        (level, label, keyword or own, form.format(title=title, spdx=spdx))
        for level, _, keyword, form in FORMS
        for label, own, title, spdx in LICENSES
    ]
    for label, _, _, spdx in LICENSES:
        keyword = re.match(r"\w+", spdx)[0].lower()
        if label in AMBIGUOUS:
            rules.append((2, label, keyword, f"(?:{_LICENSED}|{_FIELD})(?-i:{_bare(spdx)})"))
        else:
            rules.append((2, label, keyword, f"(?:{_LICENSED}|{_OFFERED}|{_FIELD}){_bare(spdx)}"))
    rules += [(2, *sentence) for sentence in SENTENCES]
    for label, keyword, name in SHORT_NAMES:
        rules.append((2, label, keyword, f"(?:{_LICENSED}|{_OFFERED}|{_BOUND}|{_FIELD})(?:{name})"))
        rules.append((3, label, keyword, f"(?:{name})"))
    return [(level, label, keyword, "(?i)" + _wrapped(pattern)) for level, label, keyword, pattern in rules]


def _rules_column() -> Column:
    """All rules as one constant."""
    names = ("order", "level", "label", "keyword", "pattern")
    rules = [dict(zip(names, (order, *rule))) for order, rule in enumerate(signature_rules())]
    return F.from_json(
        F.lit(json.dumps(rules)), "array<struct<order: int, level: int, label: string, keyword: string, pattern: string>>"
    )


def detections(docs: DataFrame) -> DataFrame:
    """Spans found by the signature rules: ``key_a, key_b, label, level, start, end``.

    Spans inside another of the same or a better level are left out; of equal
    spans the first rule's stays.
    """
    # As the argument of a lambda, the lower-case text is made once for all comparisons.
    lowered = F.array(F.lower("text"))
    offered = F.col("text").rlike("(?i)" + _wrapped(_OFFERED.removesuffix(_TERMS)))
    anchored = docs.select(*row_key("doc_id", "text"), "text").filter(
        F.exists(lowered, lambda t: reduce(Column.__or__, (F.contains(t, F.lit(a)) for a in ANCHORS)))
        | (F.exists(lowered, lambda t: F.contains(t, F.lit("under"))) & offered)
    )
    # Keywords of two words are also found across a line's end.
    flat = F.transform(lowered, lambda t: F.concat_ws("\n", t, F.regexp_replace(t, GAP, " ")))
    rules = F.flatten(F.transform(flat, lambda t: F.filter(_rules_column(), lambda r: F.contains(t, r["keyword"]))))
    # A plain explode would have Spark find the rules of every text before the filter, to skip empty arrays.
    gated = anchored.select("key_a", "key_b", "text", F.explode_outer(rules).alias("rule"))
    matched = gated.filter(F.call_function("rlike", F.col("text"), F.col("rule.pattern")))
    # What lies between matches and the matches themselves add up to positions.
    between = F.call_function("split", F.col("text"), F.col("rule.pattern"), F.lit(-1))
    found = F.regexp_extract_all("text", F.col("rule.pattern"), F.lit(0))
    pieces = F.arrays_zip(
        F.transform(between, F.length).alias("before"), F.transform(found, F.length).alias("width")
    )
    document = ["key_a", "key_b"]
    placed = matched.select(*document, "rule.order", "rule.level", "rule.label", F.posexplode(pieces).alias("nth", "piece"))
    so_far = Window.partitionBy(*document, "order").orderBy("nth")
    # Rows repeated with id and text have the same places, which count once.
    placed = placed.withColumn("again", F.equal_null(F.lag("nth").over(so_far), F.col("nth")))
    width = F.col("piece.before") + F.coalesce("piece.width", F.lit(0))
    spans = placed.withColumn("end", F.sum(F.when(~F.col("again"), width)).over(so_far))
    spans = spans.filter(~F.col("again") & F.col("piece.width").isNotNull())
    spans = spans.withColumn("start", F.col("end") - F.col("piece.width"))

    outer_first = (
        Window.partitionBy(*document)
        .orderBy("start", F.desc("end"), "level", "order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = reduce(
        Column.__or__,
        (
            (F.col("level") >= level)
            & F.coalesce(F.max(F.when(F.col("level") == level, F.col("end"))).over(outer_first) >= F.col("end"), F.lit(False))
            for level in LEVELS
        ),
    )
    return spans.withColumn("inside", inside).filter(~F.col("inside")).select(*document, "label", "level", "start", "end")


def _phrase_starts(tokens: Column, phrase: str) -> Column:
    parts = phrase.split()
    last = F.size(tokens) - len(parts)
    at = F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))
    return F.filter(at, lambda i: reduce(Column.__and__, (F.get(tokens, i + k) == w for k, w in enumerate(parts))))


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Licenses named in each document.

    Returns ``doc_id``; ``n_words``; ``n_base``, how often a phrase's words stand
    consecutively; ``first_word`` and ``last_word``, the smallest and largest
    position where one starts (null without any); ``base_labels`` of the
    phrases; ``labels``, which adds those of the signature rules; and ``score``,
    the confidence of the best detection (0 without any).  Labels are distinct
    and sorted.

    Null counts as empty.  Rows equal in id and text get equal results.  Other
    columns are ignored; an empty table gives no rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lowered = F.lower(text)
    # Words are only put in lower case and searched where a phrase does occur.
    hint = reduce(
        Column.__or__,
        (
            F.contains(lowered, F.lit(p.split()[0])) & text.rlike("(?i)" + f"[^{WORD[1:-2]}]+".join(p.split()))
            for p in phrases
        ),
    )
    tokens = docs.select("doc_id", *row_key("doc_id", "text"), F.size(words(text)).alias("n_words"),
                         F.when(hint, words(lower_ascii(text))).alias("w"))
    starts = tokens.select(
        "doc_id", "key_a", "key_b", "n_words",
        *(F.when(F.col("w").isNotNull(), _phrase_starts(F.col("w"), p)).alias(f"p{i}") for i, p in enumerate(phrases)),
    )
    every = F.flatten(F.filter(F.array(*(F.col(f"p{i}") for i in range(len(phrases)))), lambda a: a.isNotNull()))
    said = F.array_compact(F.array(*(F.when(F.size(F.coalesce(f"p{i}", F.array().cast("array<int>"))) > 0, F.lit(label)) for i, label in enumerate(phrases.values()))))
    base = starts.select("doc_id", "key_a", "key_b", "n_words", every.alias("at"), F.array_distinct(said).alias("base"))

    found = landed(
        detections(docs).groupBy("key_a", "key_b").agg(F.collect_set("label").alias("found"), F.min("level").alias("level")),
        "licenses",
    )
    confidence = F.create_map(*(F.lit(x) for pair in CONFIDENCE.items() for x in pair))
    mention = F.when(F.size("at") > 0, F.lit(CONFIDENCE[LEVELS[-1]])).otherwise(0.0)
    labels = F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))
    return base.join(found, ["key_a", "key_b"], "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size("at").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"),
        F.array_join(F.sort_array("base"), ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.greatest(mention, F.coalesce(F.element_at(confidence, F.col("level")), F.lit(0.0))).alias("score"),
    )
