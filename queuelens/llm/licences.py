"""Find known licence texts by canonical digest.

A text's canonical form has lower-case letters and digits only, without copyright
lines, with equivalent spellings made one.  Two copies of a licence that differ
in case, punctuation, line breaks or copyright holder have the same form, and so
the same digest.  Whole texts, and each of their lines, are joined with the
digests of known licence texts and notices.  A name alone, such as "MIT License",
counts as a notice if it is the whole text; on a line it may be a heading.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.llm.licence_names import names, notices
from queuelens.llm.staging import table

# Spellings that mean the same in licence texts, and the one kept.
EQUIVALENT_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "favour": "favor",
    "merchantibility": "merchantability",
    "noninfringment": "noninfringement",
    "v2": "version 2",
    "v3": "version 3",
    "https": "http",
}

_COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(copyright|\(c\)|©|all rights reserved)(?![^\n]*(notice|holder|owner))[^\n]*$"

# Only lines with a year: in long licences, a line of the terms can begin with "copyright" or "(c)".
_DATED_COPYRIGHT_LINE = (
    r"(?im)^[^\p{L}\p{N}\n]*(copyright|\(c\)|©)[^\p{L}\p{N}\n]*(c\)|©)?[^\p{L}\p{N}\n]*(\d{4}|yyyy|year)[^\n]*$"
    r"|^[^\p{L}\p{N}\n]*all rights reserved[^\p{L}\p{N}\n]*$"
)

# Wordings that differ between copies of one text, in lower-case words, and the one kept.
_FREE_WORDINGS = {
    r"^ (?:(?:[^ ]+ ){1,4}(?:is|are) )?(?:made )?(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?": " licensed under ",
    r"^ (?:spdx license identifier|license) ": " licensed under ",
    r" neither the names? of .{1,200}? nor the names of (?:its |their |the |any |other )*": " neither the holder nor ",
    r" provided by .{1,200}? as is ": " provided as is ",
    r" in no event shall .{1,200}? be liable ": " in no event be liable ",
    r" (?:51 franklin st(?:reet)? (?:fifth floor )?boston ma 02110 1301|59 temple place (?:suite 330 )?boston ma 02111 1307|675 mass ave cambridge ma 02139)(?: usa)? ": " ",
    r" if not (?:see http (?:www )?gnu org licenses|write to the free software foundation(?: inc)?) ": " ",
}

_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_SHORT_TEXT = 3000
_SHORT_NAME = 200


def canonical(text: Column, copyright_line: str = _COPYRIGHT_LINE) -> Column:
    """The canonical form of a licence text; NULL counts as empty."""
    words = F.regexp_replace(F.coalesce(text, F.lit("")), copyright_line, " ")
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(words), r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, kept in EQUIVALENT_SPELLINGS.items():
        words = F.replace(words, F.lit(f" {spelling} "), F.lit(f" {kept} "))
    for wording, kept in _FREE_WORDINGS.items():
        words = F.regexp_replace(words, wording, kept)
    return F.trim(words)


def _wordings(text: str, titles: list[str]) -> Iterator[str]:
    """``text`` as it is usually copied: with or without title, appendix, preface and list numbers."""
    bodies = [text]
    sections = re.split(r"\n={60,}\n", text)
    if len(sections) == 4:
        bodies += [sections[2], "\n".join(sections[2:])]
    if _END_OF_TERMS in text:
        terms = text.partition(_END_OF_TERMS)[0]
        bodies += [terms, terms + _END_OF_TERMS]
    for body in bodies:
        yield body
        title, _, rest = body.strip().partition("\n\n")
        if rest and len(" ".join(title.split())) < 100 and not title.endswith("."):
            yield rest
            body = rest
        if len(body) < _SHORT_TEXT:
            for form in (body, re.sub(r"(?m)^\s*\d\.\s", "", body)):
                yield form
                yield from (f"{the}{name}\n\n{form}" for name in titles for the in ("", "The "))


def known_licences(spark: SparkSession) -> DataFrame:
    """Licence texts and notices that come with the library: ``license_id``, ``text``.

    Each file of ``licence_texts`` holds one text and is named for its SPDX
    identifier; what follows an ``@`` in the name tells several texts apart.
    Notices are made from the names in ``licence_names``.
    """
    folder = resources.files("queuelens.llm") / "licence_texts"
    files = sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))
    titles: dict[str, list[str]] = {}
    for licence, name in names():
        titles.setdefault(licence, []).append(name)
    rows = []
    for name, text in files:
        licence = name.split("@")[0]
        whole = len(text) > _SHORT_NAME and not name.endswith("@notice")
        rows += [(licence, t) for t in (_wordings(text, titles.get(licence, [])) if whole else [text])]
    return spark.createDataFrame(list(dict.fromkeys([*rows, *notices()])), "license_id string, text string")


def licence_matches(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """Licences of each row of ``docs`` (``doc_id``, ``text``).

    ``license_id`` names the licence that the whole text is, else NULL;
    ``line_license_ids`` lists those that single lines state, in order of name.
    Blank texts match nothing.  Of equal known texts the first name counts.
    ``licences`` is a short list (``license_id``, ``text``).
    """
    digests = F.array(*(F.sha2(canonical(F.col("text"), line), 256) for line in (_COPYRIGHT_LINE, _DATED_COPYRIGHT_LINE)))
    blank = F.sha2(F.lit(""), 256)
    known = licences.select(F.explode(digests).alias("digest"), "license_id").where(F.col("digest") != blank)
    known = known.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    table_of = {r["digest"]: r["license_id"] for r in known.collect()}
    names = docs.sparkSession.createDataFrame(list(table_of.items()), "digest string, found string")

    rows = docs.select(F.monotonically_increasing_id().alias("row_no"), F.col("doc_id").alias("doc_id"), F.col("text").alias("text"))
    lines = F.array_distinct(F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: F.length(F.trim(x)) > 0))
    name = F.when(F.length("text") < _SHORT_NAME, F.concat(F.lit("Licensed under the "), "text"))
    part = lambda text, whole, dated=False: F.struct(F.lit(whole).alias("whole"), F.lit(dated).alias("dated"), text.alias("part"))
    parts = F.concat(F.array(part(F.col("text"), True), part(F.col("text"), True, True), part(name, True)), F.transform(lines, lambda x: part(x, False)))
    form = F.when(F.col("p.dated"), canonical(F.col("p.part"), _DATED_COPYRIGHT_LINE)).otherwise(canonical(F.col("p.part")))
    every = rows.select("row_no", "doc_id", F.explode(parts).alias("p")).select("row_no", "doc_id", "p.whole", F.sha2(form, 256).alias("digest"))
    matched = every.join(F.broadcast(names), "digest", "left")
    return matched.groupBy("row_no", "doc_id").agg(
        F.max(F.when(F.col("whole"), F.col("found"))).alias("license_id"),
        F.sort_array(F.collect_set(F.when(~F.col("whole"), F.col("found")))).alias("line_license_ids"),
    ).drop("row_no")


def licence_matches_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every row of ``documents``."""
    return licence_matches(table(spark, folder, "documents"), known_licences(spark))
