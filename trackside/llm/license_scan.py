"""Licence detection by ordered signature rules.

Rules are regular expressions over the words of a text. Only texts with one of
the key words that every rule needs are searched, and there only with the
rules whose own key word occurs. A match that lies within a longer one, or
within an equally long one of an earlier rule, is suppressed.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that always give their label, in words.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label: regular expression of the licence's name in lower-case words, and its SPDX identifier.
LICENSES = {
    "mit": ("mit|expat", "mit"),
    "mit-0": ("mit no attribution", "mit 0"),
    "apache-2": ("apache( software)?( license)?( version| ?v)? ?2( 0)?", "apache 2 0"),
    "apache-1.1": ("apache( software)?( license)?( version| ?v)? ?1 1", "apache 1 1"),
    "apache-1": ("apache( software)?( license)?( version| ?v)? ?1 0", "apache 1 0"),
    "bsd-2": ("(bsd 2 clause|2 clause bsd|simplified bsd|freebsd)", "bsd 2 clause"),
    "bsd-3": ("(bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)", "bsd 3 clause"),
    "bsd-4": ("(bsd 4 clause|4 clause bsd|original bsd)", "bsd 4 clause"),
    "bsd-0": ("(zero clause bsd|bsd zero clause|0bsd)", "0bsd"),
    "bsd": ("(bsd|berkeley software distribution)", "bsd"),
    "isc": ("isc|internet systems consortium", "isc"),
    "gpl-1": ("(gnu )?(gpl|general public license)( version| ?v)? ?1( 0)?", "gpl 1 0"),
    "gpl-2": ("(gnu )?(gpl|general public license)( version| ?v)? ?2( 0)?", "gpl 2 0"),
    "gpl-3": ("(gnu )?(gpl|general public license)( version| ?v)? ?3( 0)?", "gpl 3 0"),
    "gpl": ("(gnu )?(gpl|general public license)", "gpl"),
    "lgpl-2": ("(gnu )?(lgpl|(lesser|library) general public license)( version| ?v)? ?2( 0)?", "lgpl 2 0"),
    "lgpl-2.1": ("(gnu )?(lgpl|(lesser|library) general public license)( version| ?v)? ?2 1", "lgpl 2 1"),
    "lgpl-3": ("(gnu )?(lgpl|(lesser|library) general public license)( version| ?v)? ?3( 0)?", "lgpl 3 0"),
    "lgpl": ("(gnu )?(lgpl|(lesser|library) general public license)", "lgpl"),
    "agpl-3": ("(gnu )?(agpl|affero (gpl|general public license))( version| ?v)? ?3( 0)?", "agpl 3 0"),
    "agpl": ("(gnu )?(agpl|affero (gpl|general public license))", "agpl 1 0"),
    "gfdl": ("(gnu )?(gfdl|free documentation license)", "gfdl 1 3"),
    "mpl-1.1": ("(mpl|mozilla public license)( version| ?v)? ?1 1", "mpl 1 1"),
    "mpl-2": ("(mpl|mozilla public license)( version| ?v)? ?2( 0)?", "mpl 2 0"),
    "epl-1": ("(epl|eclipse public license)( version| ?v)? ?1( 0)?", "epl 1 0"),
    "epl-2": ("(epl|eclipse public license)( version| ?v)? ?2( 0)?", "epl 2 0"),
    "edl-1": ("eclipse distribution license( version| ?v)?( 1( 0)?)?", "bsd 3 clause eclipse"),
    "cddl-1": ("(cddl|common development and distribution license)( version| ?v)?( 1( 0| 1)?)?", "cddl 1 0"),
    "cpl-1": ("common public license( version| ?v)?( 1( 0)?)?", "cpl 1 0"),
    "cpal-1": ("common public attribution license( version| ?v)?( 1( 0)?)?", "cpal 1 0"),
    "eupl-1.1": ("(eupl|european union public licen[sc]e)( version| ?v)? ?1 1", "eupl 1 1"),
    "eupl-1.2": ("(eupl|european union public licen[sc]e)( version| ?v)? ?1 2", "eupl 1 2"),
    "osl-3": ("open software license( version| ?v)?( 3( 0)?)?", "osl 3 0"),
    "afl-3": ("academic free license( version| ?v)?( 3( 0)?)?", "afl 3 0"),
    "artistic-1": ("artistic license( version| ?v)? ?1( 0)?", "artistic 1 0"),
    "artistic-2": ("artistic license( version| ?v)? ?2( 0)?", "artistic 2 0"),
    "perl": ("(the )?same terms as perl( itself)?", "artistic 1 0 perl"),
    "python-2": ("(python software foundation|psf|python) license( version| ?v)?( 2)?", "psf 2 0"),
    "ruby": ("ruby license", "ruby"),
    "php-3": ("php license( version| ?v)?( 3( 0?1)?)?", "php 3 01"),
    "zend-2": ("zend engine license( version| ?v)?( 2( 0)?)?", "zend 2 0"),
    "zlib": ("zlib( libpng)?", "zlib"),
    "libpng": ("libpng", "libpng 2 0"),
    "bsl-1": ("boost( software)? license( version| ?v)?( 1( 0)?)?", "bsl 1 0"),
    "busl-1.1": ("business source license( version| ?v)?( 1 1)?", "busl 1 1"),
    "sspl-1": ("(sspl|server side public license)( version| ?v)?( 1( 0)?)?", "sspl 1 0"),
    "elastic-2": ("elastic license( version| ?v)?( 2( 0)?)?", "elastic 2 0"),
    "unlicense": ("unlicense", "unlicense"),
    "wtfpl": ("(wtfpl|do what the fuck you want to public license)", "wtfpl"),
    "public-domain": ("(in|into|to) the public domain", "publicdomain"),
    "cc0": ("(cc0|cc zero|creative commons zero)( 1 0)?( universal)?", "cc0 1 0"),
    "cc-by": ("(cc by|creative commons attribution)( [1-4] [05])?( international| unported)?", "cc by 4 0"),
    "cc-by-sa": ("(cc by sa|creative commons attribution share ?alike)( [1-4] [05])?", "cc by sa 4 0"),
    "cc-by-nd": ("(cc by nd|creative commons attribution no ?deriv(ative)?s?)( [1-4] [05])?", "cc by nd 4 0"),
    "cc-by-nc": ("(cc by nc|creative commons attribution non ?commercial)( [1-4] [05])?", "cc by nc 4 0"),
    "cc-by-nc-sa": ("(cc by nc sa|creative commons attribution non ?commercial share ?alike)( [1-4] [05])?", "cc by nc sa 4 0"),
    "cc-by-nc-nd": ("(cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s?)( [1-4] [05])?", "cc by nc nd 4 0"),
    "odbl-1": ("(odbl|open (data commons open )?database license)( version| ?v)?( 1( 0)?)?", "odbl 1 0"),
    "odc-by-1": ("(odc by|open data commons attribution license)( version| ?v)?( 1( 0)?)?", "odc by 1 0"),
    "pddl-1": ("(pddl|public domain dedication and license)( version| ?v)?( 1( 0)?)?", "pddl 1 0"),
    "cdla-permissive": ("community data license agreement permissive( version| ?v)?( [12]( 0)?)?", "cdla permissive 2 0"),
    "cdla-sharing": ("community data license agreement sharing( version| ?v)?( 1( 0)?)?", "cdla sharing 1 0"),
    "ogl-uk-3": ("open government licen[sc]e( version| ?v)?( [123]( 0)?)?", "ogl uk 3 0"),
    "ofl-1.1": ("(sil )?(ofl|open font license)( version| ?v)?( 1 [01])?", "ofl 1 1"),
    "ubuntu-font-1": ("ubuntu font licen[sc]e( version| ?v)?( 1( 0)?)?", "ubuntu font 1 0"),
    "ms-pl": ("(ms pl|microsoft public license)", "ms pl"),
    "ms-rl": ("(ms rl|microsoft reciprocal license)", "ms rl"),
    "ncsa": ("(university of illinois )?ncsa( open source)?", "ncsa"),
    "w3c": ("w3c software( notice and)? license", "w3c"),
    "x11": ("x11", "x11"),
    "curl": ("curl license", "curl"),
    "openssl": ("openssl license", "openssl"),
    "postgresql": ("postgresql license", "postgresql"),
    "vim": ("vim license", "vim"),
    "tcl": ("tcl tk license", "tcl"),
    "upl-1": ("universal permissive license( version| ?v)?( 1( 0)?)?", "upl 1 0"),
    "blueoak-1": ("blue oak model license( version| ?v)?( 1( 0)?( 0)?)?", "blueoak 1 0 0"),
    "mulan-2": ("mulan (psl|permissive software license)( version| ?v)?( 2)?", "mulanpsl 2 0"),
    "cecill-2": ("cecill( free software)?( license)?( agreement)?( version| ?v)?( 2( [01])?)?", "cecill 2 1"),
    "hpnd": ("historical permission notice and disclaimer", "hpnd"),
    "ipl-1": ("ibm public license( version| ?v)?( 1( 0)?)?", "ipl 1 0"),
    "npl-1.1": ("netscape public license( version| ?v)?( 1 [01])?", "npl 1 1"),
    "apsl-2": ("apple public source license( version| ?v)?( [12]( [012])?)?", "apsl 2 0"),
    "rpl-1.5": ("reciprocal public license( version| ?v)?( 1 [15])?", "rpl 1 5"),
    "qpl-1": ("q public license( version| ?v)?( 1( 0)?)?", "qpl 1 0"),
    "llama": ("llama [234]( [123])? community license", "llama"),
    "openrail": ("(open ?rail( m)?|responsible ai license)", "openrail"),
}

#: Names that mean other things too, so that "under" before them needs a word about licensing.
AMBIGUOUS = {"mit", "isc", "bsd", "x11", "zlib", "libpng", "ncsa", "openrail"}

#: What stands around a licence's name, in order of priority, and the score of such a match.
CONTEXTS = (
    (r"spdx license identifier {spdx}( only| or later)?", "spdx", 1.0),
    (
        r"(licen[sc]ed|released|distributed|available|published|provided|shared|redistribute it) "
        r"(to you )?under (the )?(terms of (the )?)?(a )?({name})( licen[sc]e)?",
        "under",
        0.95,
    ),
    (r"under (the )?(terms of (the )?)?({name})( licen[sc]e)?", "under", 0.9),
    (r"({name}) licen[sc]ed?", "licen", 0.7),
    (r"licen[sc]e (is )?({name})", "licen", 0.6),
)
_WORK = "(work|works|software|code|file|files|program|library|text|book|ebook|document|image|data|material)"
_GRANT = "permission is hereby granted free of charge"
_GNU = "as published by the free software foundation (either )?version"
#: Label, regular expression and key word of public-domain dedications and of sentences from the licences themselves.
SENTENCES = (
    ("public-domain", "(released|placed|put|dedicated|donated|given|contributed|committed)( [^ ]+){0,4} (in|into|to) the public domain", "public domain"),
    ("public-domain", f"(this|these|the) {_WORK} (is|are) (hereby |now )?(in the )?public domain", "public domain"),
    ("unlicense", "this is free and unencumbered software( released into the public domain)?", "unencumbered"),
    ("cc0", "to the extent possible under law( [^ ]+){1,20} waived all copyright", "waived all copyright"),
    ("mit", f"{_GRANT}( to any person obtaining a copy)?", _GRANT),
    ("bsl-1", f"{_GRANT} to any person or organization obtaining a copy", _GRANT),
    ("ofl-1.1", f"{_GRANT} to any person obtaining a copy of the font software", _GRANT),
    ("isc", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("hpnd", "permission to use copy modify( and)? distribute( and sell)? this software and its documentation for any purpose", "and its documentation"),
    ("bsd", "redistribution and use in source and binary forms( with or without modification)?( are permitted)?", "redistribution and use"),
    ("bsd-3", "neither the names? of( [^ ]+){1,25} may be used to endorse or promote products", "endorse or promote"),
    ("bsd-4", "all advertising materials mentioning features or use of this software", "advertising materials"),
    ("zlib", "without any express or implied warranty in no event will the authors be held liable", "will the authors be held liable"),
    ("gpl-2", f"under the terms of the gnu general public license {_GNU} 2 of the license", "general public license as published"),
    ("gpl-3", f"under the terms of the gnu general public license {_GNU} 3 of the license", "general public license as published"),
    ("lgpl-2", f"under the terms of the gnu (lesser|library) general public license {_GNU} 2 of the license", "general public license as published"),
    ("lgpl-2.1", f"under the terms of the gnu lesser general public license {_GNU} 2 1 of the license", "general public license as published"),
    ("lgpl-3", f"under the terms of the gnu lesser general public license {_GNU} 3 of the license", "general public license as published"),
    ("agpl-3", f"under the terms of the gnu affero general public license {_GNU} 3 of the license", "general public license as published"),
)
#: A text without any of these has no licence statement.
KEY_WORDS = (
    r"(?i)licen[sc]|spdx|(?<![a-z0-9])(?:under|cc)(?![a-z0-9])|public[^a-z0-9]+domain|unencumbered"
    r"|permission|redistribution|endorse|advertising|held[^a-z0-9]+liable"
)
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def signature_rules() -> list[dict]:
    """Every licence in every context, and the sentences: ``label``, ``pattern``, ``key`` word, ``priority`` and ``score``."""
    rules = []
    for priority, (context, key, score) in enumerate(CONTEXTS):
        for label, (name, spdx) in LICENSES.items():
            pattern = context.format(name=name, spdx=spdx)
            if label in AMBIGUOUS and pattern.startswith("under "):
                pattern = f"under (the )?(terms of (the )?)?({name}) licen[sc]e"
            rules.append({"label": label, "pattern": f" {pattern}(?= )", "key": key, "priority": priority, "score": score})
    for label, pattern, key in SENTENCES:
        rules.append({"label": label, "pattern": f" {pattern}(?= )", "key": key, "priority": len(CONTEXTS), "score": 0.95})
    return rules


def _spaces(text: F.Column) -> F.Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: F.Column, phrase: str, label: str) -> F.Column:
    """First word, and label, of every place where the phrase's words follow each other; ``words`` has a space around each."""
    parts = F.split(words, f" {phrase}(?= )")
    length = len(phrase.split())
    start = F.struct(F.lit(0).alias("before"), F.array().cast("array<struct<at: long, label: string>>").alias("places"))

    def add(state: F.Column, part: F.Column) -> F.Column:
        # A space precedes each word of a part, so its spaces count the words between phrases.
        at = state["before"] + _spaces(part)
        place = F.struct(at.cast("long").alias("at"), F.lit(label).alias("label"))
        return F.struct((at + length).alias("before"), F.concat(state["places"], F.array(place)).alias("places"))

    return F.aggregate(F.slice(parts, F.lit(1), F.size(parts) - 1), start, add, lambda state: state["places"])


def _matches(words: F.Column, rules: F.Column) -> F.Column:
    """Start, end, priority, label and score of all matches of the rules whose key word occurs."""

    def of_rule(rule: F.Column) -> F.Column:
        start = F.struct(F.lit(1).alias("next"), F.array().cast("array<int>").alias("at"))

        def find(state: F.Column, pair: F.Column) -> F.Column:
            at = state["next"] + F.length(pair["before"])
            return F.struct((at + F.length(pair["text"])).alias("next"), F.concat(state["at"], F.array(at)).alias("at"))

        def located(texts: F.Column) -> F.Column:
            between = F.slice(F.split(words, rule["pattern"]), F.lit(1), F.size(texts))
            pairs = F.zip_with(texts, between, lambda text, before: F.struct(text.alias("text"), before.alias("before")))
            places = F.aggregate(pairs, start, find, lambda state: state["at"])
            return F.zip_with(places, texts, match)

        def match(at: F.Column, text: F.Column) -> F.Column:
            return F.struct(
                at.alias("start"), (at + F.length(text)).alias("end"), rule["priority"].alias("priority"),
                rule["label"].alias("label"), rule["score"].alias("score"),
            )

        # One array in another, so that the texts are searched once; most rules find none and stop there.
        found = F.filter(F.array(F.regexp_extract_all(words, rule["pattern"], F.lit(0))), lambda texts: F.size(texts) > 0)
        return F.flatten(F.transform(found, located))

    return F.flatten(F.transform(F.filter(rules, lambda rule: F.contains(words, rule["key"])), of_rule))


def _uncovered(matches: F.Column) -> F.Column:
    """The matches that lie in no longer match, nor in an equally long one of an earlier rule.

    From left to right, and longer ones first, a match is covered if an earlier one reaches as far.
    """
    ordered = F.array_sort(
        F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (-m["end"]).alias("back"), m["priority"].alias("priority"), m["label"].alias("label"), m["score"].alias("score")))
    )
    kind = "start: int, back: int, priority: int, label: string, score: double"
    start = F.struct(F.lit(0).alias("reached"), F.array().cast(f"array<struct<{kind}>>").alias("kept"))

    def sweep(state: F.Column, match: F.Column) -> F.Column:
        last = F.get(state["kept"], F.size(state["kept"]) - 1)
        same = (match["start"] == last["start"]) & (match["back"] == last["back"]) & (match["priority"] == last["priority"])
        keep = (-match["back"] > state["reached"]) | F.coalesce(same, F.lit(False))
        return F.struct(
            F.greatest(state["reached"], -match["back"]).alias("reached"),
            F.when(keep, F.concat(state["kept"], F.array(match))).otherwise(state["kept"]).alias("kept"),
        )

    return F.aggregate(ordered, start, sweep, lambda state: state["kept"])


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences each document names.

    Words are runs of letters, digits and non-ASCII characters, with A-Z as a-z.
    Returns ``doc_id``, ``n_words``, ``n_base`` (places where the words of one of
    ``PHRASES`` follow each other), ``first_word`` and ``last_word`` (their
    smallest and largest first word, from 0, else null), ``base_labels`` (theirs)
    and ``labels`` (also those of the signature rules), both sorted and joined by
    commas, and ``score``, the highest of a rule that holds, 1 for a phrase.
    A null text is empty; a text without licences has empty labels and score 0.
    """
    rule_type = "array<struct<label: string, pattern: string, key: string, priority: int, score: double>>"
    rules = F.from_json(F.lit(json.dumps(signature_rules())), rule_type)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    body = F.coalesce(F.col(text), F.lit(""))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(body, upper, lower), _BETWEEN, " ")), F.lit(" "))
    found = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.regexp_count(body, F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(body.rlike(KEY_WORDS), words).alias("words"),
    )
    places = [_places(F.col("words"), phrase, label) for phrase, label in PHRASES.items()]
    found = found.withColumn("places", F.when(F.col("words").isNotNull(), F.concat(*places)))
    found = found.withColumn("matches", F.when(F.col("words").isNotNull(), _matches(F.col("words"), rules)))
    found = found.withColumn("matches", _uncovered(F.col("matches")))
    phrases = F.coalesce("places.label", F.array().cast("array<string>"))
    signed = F.coalesce("matches.label", F.array().cast("array<string>"))

    def joined(labels: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min("places.at").alias("first_word"),
        F.array_max("places.at").alias("last_word"),
        joined(phrases).alias("base_labels"),
        joined(F.concat(phrases, signed)).alias("labels"),
        F.when(F.size(phrases) > 0, 1.0).otherwise(F.coalesce(F.array_max("matches.score"), F.lit(0.0))).alias("score"),
    )
