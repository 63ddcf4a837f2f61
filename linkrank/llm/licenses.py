"""License statements in documents, by ordered signature rules.

Rules are regular expressions over normalised words (lower-case, one blank
apart). A rule is tried only on texts that contain its keyword. Where
detections overlap, one that lies inside another of the same or a higher
priority is dropped, so "licensed under the apache license version 2 0" is
reported once and not again as "apache license". Everything runs as Spark SQL
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.tables import saved

#: License label, a word that its name always has, the name in normalised words, and the short identifier.
LICENSES = [
    ("agpl", "affero", r"gnu affero general public licen[sc]e", r"agpl"),
    ("apache", "apache", r"apache (?:software )?licen[sc]e", r"apache"),
    ("artistic", "artistic", r"artistic licen[sc]e", r"artistic"),
    ("beerware", "beerware", r"beerware licen[sc]e", r"beerware"),
    ("boost", "boost", r"boost software licen[sc]e", r"bsl"),
    ("bsd", "bsd", r"(?:(?:two|three|four|[0234]) clause )?bsd (?:[0234] clause )?licen[sc]e", r"bsd(?: [0234] clause)?"),
    ("cc-by", "cc", r"cc by(?! (?:nc|nd|sa)\b)", r"cc by"),
    ("cc-by-nc", "nc", r"cc by nc(?! (?:nd|sa)\b)", r"cc by nc"),
    ("cc-by-nc-nd", "nd", r"cc by nc nd", r"cc by nc nd"),
    ("cc-by-nc-sa", "sa", r"cc by nc sa", r"cc by nc sa"),
    ("cc-by-nd", "nd", r"cc by nd", r"cc by nd"),
    ("cc-by-sa", "sa", r"cc by sa", r"cc by sa"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", r"cc0"),
    ("cddl", "cddl", r"cddl", r"cddl"),
    ("cecill", "cecill", r"cecill(?: [abc])?(?: licen[sc]e)?", r"cecill"),
    ("cpl", "common", r"common public licen[sc]e", r"cpl"),
    ("ecl", "educational", r"educational community licen[sc]e", r"ecl"),
    ("epl", "eclipse", r"eclipse public licen[sc]e", r"epl"),
    ("eupl", "european", r"european union public licen[sc]e", r"eupl"),
    ("gfdl", "documentation", r"gnu free documentation licen[sc]e", r"gfdl"),
    ("gpl", "general", r"(?<!lesser )(?<!affero )general public licen[sc]e", r"gpl"),
    ("isc", "isc", r"isc licen[sc]e", r"isc"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e", r"lgpl"),
    ("lppl", "latex", r"latex project public licen[sc]e", r"lppl"),
    ("mit", "mit", r"mit licen[sc]e", r"mit"),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", r"mpl"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e", r"ms rl"),
    ("ncsa", "illinois", r"university of illinois (?:ncsa )?open source licen[sc]e", r"ncsa"),
    ("odbl", "database", r"open (?:data commons open )?database licen[sc]e", r"odbl"),
    ("ofl", "font", r"(?:sil )?open font licen[sc]e", r"ofl"),
    ("openssl", "openssl", r"openssl licen[sc]e", r"openssl"),
    ("osl", "open", r"open software licen[sc]e", r"osl"),
    ("php", "php", r"php licen[sc]e", r"php"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e", r"postgresql"),
    ("public-domain", "domain", r"(?:dedicated to|released into|in) the public domain", r"public domain"),
    ("python", "python", r"python software foundation licen[sc]e", r"psf"),
    ("qpl", "public", r"q public licen[sc]e", r"qpl"),
    ("ruby", "ruby", r"ruby licen[sc]e", r"ruby"),
    ("unlicense", "unlicense", r"(?:the )?unlicense", r"unlicense"),
    ("upl", "universal", r"universal permissive licen[sc]e", r"upl"),
    ("vim", "vim", r"vim licen[sc]e", r"vim"),
    ("w3c", "w3c", r"w3c (?:software )?(?:notice and )?licen[sc]e", r"w3c"),
    ("wtfpl", "wtfpl", r"wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11 licen[sc]e", r"x11"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[sc]e", r"zlib"),
]

#: More names of these licenses: label, a word that the name always has, and the name.
SPELLED_OUT = [
    ("beerware", "beer", r"beer ware licen[sc]e"),
    ("cc-by", "attribution", r"creative commons attribution(?! (?:non ?commercial|share ?alike|no ?deriv))"),
    ("cc-by-nc", "attribution", r"creative commons attribution non ?commercial(?! (?:share ?alike|no ?deriv))"),
    ("cc-by-nc-nd", "attribution", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nc-sa", "attribution", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nd", "attribution", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-sa", "attribution", r"creative commons attribution share ?alike"),
    ("cc0", "zero", r"creative commons zero"),
    ("cddl", "development", r"common development and distribution licen[sc]e"),
]

#: Sentences that only the text of a license, or its usual notice, has: label, a word of it, and the sentence.
TEXTS = [
    ("agpl", "affero", r"under the terms of the gnu affero general public licen[sc]e as published by"),
    ("apache", "compliance", r"you may not use this file except in compliance with the licen[sc]e"),
    ("artistic", "artistic", r"the intent of this document is to state the conditions under which a package may be copied such that the copyright holder maintains some semblance of artistic control"),
    ("beerware", "beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
    ("boost", "accompanying", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions", r"redistributions of source code must retain the above copyright notice"),
    ("bsd", "endorse", r"may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("cc0", "waived", r"has waived all copyright and related or neighboring rights to"),
    ("epl", "accompanying", r"the accompanying program is provided under the terms of this eclipse public licen[sc]e"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    ("gpl", "everyone", r"everyone is permitted to copy and distribute verbatim copies of this licen[sc]e document but changing it is not allowed"),
    ("isc", "fee", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e"),
    ("mit", "charge", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "substantial", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("mpl", "mozilla", r"this source code form is subject to the terms of the mozilla public licen[sc]e"),
    ("ofl", "font", r"this font software is licen[sc]ed under the sil open font licen[sc]e"),
    ("postgresql", "agreement", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "want", r"you just do what the fuck you want to"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
]

_VERSION = r"(?: v(?:ersion)? ?[0-9]+(?: [0-9]+)*| [0-9](?: [0-9]+)*)?(?: or(?: \w+ \w+ \w+)? later)?"

#: Priority, confidence and form of a statement; {name} and {tag} stand for a license's own words.
FORMS = [
    (5, 1.0, r"spdx licen[sc]e identifier {tag}" + _VERSION),
    (4, 1.0, r"(?:re)?(?:licen[sc]ed|released|distributed|published|available|provided) under (?:the |an? )?"
             r"(?:terms (?:and conditions )?of )?(?:the )?(?:gnu )?{name}" + _VERSION),
    (3, 0.9, r"(?:subject to|governed by|covered by|permitted by|under) the (?:terms of the )?(?:gnu )?{name}" + _VERSION),
    (2, 0.8, r"licen[sc]e (?:is )?(?:the )?(?:gnu )?{tag}" + _VERSION),
    (1, 0.6, r"(?:gnu )?{name}" + _VERSION),
]

#: Statements that name no license.
GENERAL = [
    ("all-rights-reserved", "rights", 1, 0.5, r"all rights reserved"),
    ("other", "licensed", 0, 0.4, r"licensed under"),
    ("other", "licenced", 0, 0.4, r"licenced under"),
    ("other", "released", 0, 0.4, r"released under (?:[^ ]+ ){1,5}licen[sc]e"),
]

#: Every statement has one of these; most documents end here.
GATE = (r"(?i)licen[sc]e|spdx|creative[^a-z0-9]+commons|cc[^a-z0-9]+by|cc0|cddl|cecill|wtfpl|public[^a-z0-9]+domain|rights[^a-z0-9]+reserved"
        r"|(?:licensed|released|distributed|published|available|provided)[^a-z0-9]+under|hereby[^a-z0-9]+granted|permission[^a-z0-9]+notice"
        r"|binary[^a-z0-9]+forms|copyright[^a-z0-9]+notice|written[^a-z0-9]+permission|waived[^a-z0-9]+all|me[^a-z0-9]+a[^a-z0-9]+beer"
        r"|artistic[^a-z0-9]+control|fuck[^a-z0-9]+you[^a-z0-9]+want|be[^a-z0-9]+misrepresented|(?:subject|governed|covered|permitted)[^a-z0-9]+(?:to|by)[^a-z0-9]+the")

#: Phrases that are always counted, wherever their words stand together.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def signature_rules() -> list[tuple[str, str, int, float, str]]:
    """``label, keyword, priority, confidence, pattern`` of every rule.

    Each license's names and its identifier fill the forms that they belong in. All
    texts that a rule matches have its keyword among their words.
    """
    names = [(label, keyword, name) for label, keyword, name, _ in LICENSES] + SPELLED_OUT
    rules = [(label, keyword, priority, sure, form.format(name=name, tag=""))
             for label, keyword, name in names for priority, sure, form in FORMS if "{name}" in form]
    rules += [(label, tag.split(" ")[0].split("(")[0], priority, sure, form.format(name="", tag=tag))
              for label, _, _, tag in LICENSES for priority, sure, form in FORMS if "{tag}" in form]
    rules += [(label, keyword, 3, 0.95, text) for label, keyword, text in TEXTS]
    return sorted(set(rules + GENERAL))


def _words_before(text: Column, start: Column) -> Column:
    """Number of blanks before a character, which is the number of words before it."""
    before = F.substring(text, F.lit(1), start)
    return (F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit("")))).cast("long")


def _places(rules: DataFrame) -> Column:
    """``start, stop`` (characters, stop exclusive) of each match of ``pattern`` in ``words``."""
    pattern = F.concat(F.lit("(?<![^ ])(?:"), F.col("pattern"), F.lit(")(?![^ ])"))
    pieces, found = F.split(F.col("words"), pattern, -1), F.regexp_extract_all(F.col("words"), pattern, F.lit(0))
    paired = F.arrays_zip(pieces.alias("gap"), found.alias("hit"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,stop:int>>").alias("spans"))
    return F.aggregate(
        paired, start,
        lambda acc, x: F.struct(
            (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))).alias("at"),
            F.when(x["hit"].isNull(), acc["spans"]).otherwise(F.concat(acc["spans"], F.array(F.struct(
                (acc["at"] + F.length(x["gap"])).alias("start"),
                (acc["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("stop"))))).alias("spans"),
        ),
        lambda acc: acc["spans"],
    )


def license_statements(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """Two tables: ``id, n_words`` of every row, and the detections.

    A detection is ``id, label, priority, confidence, start_word, end_word`` (words
    from 0, end exclusive) and ``phrase``, true for the counted phrases, which
    are never suppressed. A word is a run of letters, digits and non-ASCII
    characters; A-Z are lower-cased. Null and empty texts have no words and no
    detections. Rows that repeat an id must repeat its text; their detections
    are the id's. Rows without an id have word counts only.
    """
    rules = [(*r, False) for r in signature_rules()]
    rules += [(label, phrase.split(" ")[0], 9, 1.0, phrase, True) for phrase, label in PHRASES.items()]
    names = ("label", "keyword", "priority", "confidence", "pattern", "phrase")
    rows = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, rule, strict=True)]) for rule in rules]
    table = docs.sparkSession.range(1).select(F.inline(F.array(*rows)))
    keywords = sorted({r[1] for r in rules})
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    word = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    text = F.col(text_col)
    normal = F.trim(F.regexp_replace(F.translate(text, upper, lower), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    counted = saved(
        docs.select(
            F.col(id_col).cast("long").alias("id"),
            F.coalesce(F.regexp_count(text, F.lit(word)), F.lit(0)).cast("long").alias("n_words"),
            F.when(text.rlike(GATE), normal).alias("words"),
        ),
        "license-texts",
    )
    gated = counted.where("words is not null and id is not null").select("id", "words").dropDuplicates(["id"])
    held = F.array_intersect(F.split("words", " "), F.array(*[F.lit(k) for k in keywords]))
    found = (
        gated.select("id", "words", F.explode(held).alias("keyword"))
        .join(F.broadcast(table), "keyword")
        .select("id", "words", "label", "priority", "confidence", "phrase", F.explode(_places(table)).alias("at"))
        .select("id", "label", "priority", "confidence", "phrase",
                _words_before(F.col("words"), F.col("at.start")).alias("start_word"),
                (_words_before(F.col("words"), F.col("at.stop")) + 1).alias("end_word"))
        .distinct()
    )
    # A detection inside an earlier-starting or longer one of at least its priority is suppressed.
    order = Window.partitionBy("id").orderBy("start_word", F.desc("end_word"), F.desc("priority"), "label").rowsBetween(
        Window.unboundedPreceding, -1)
    levels = sorted({r[2] for r in rules if not r[5]})
    inside = F.coalesce(*[
        F.when((F.col("priority") == p) & ~F.col("phrase"),
               F.max(F.when((F.col("priority") >= p) & ~F.col("phrase"), F.col("end_word"))).over(order) >= F.col("end_word"))
        for p in levels
    ], F.lit(False))
    kept = found.withColumn("inside", inside).where("not inside").drop("inside")
    return counted.select("id", "n_words"), saved(kept, "license-statements")
