"""Licence scan by canonical digest: whole texts looked up among known licences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from particula.llm.license_texts import published_forms

#: Spellings that mean the same in a licence; each pair is replaced inside words too.
EQUIVALENTS = (
    ("licence", "license"), ("acknowledgement", "acknowledgment"), ("favour", "favor"), ("fulfilment", "fulfillment"),
    ("judgement", "judgment"), ("merchantibility", "merchantability"), ("organisation", "organization"), ("sub license", "sublicense"),
    ("non infringement", "noninfringement"), ("non commercial", "noncommercial"), ("copyright owner", "copyright holder"),
    ("per cent", "percent"), ("https", "http"), ("write to the free software foundation inc", "see http www gnu org licenses"),
    (" http fsf org", ""), ("ty coon", "moe ghoul"), ("gnu org philosophy why", "gnu org licenses why"),
)
#: A line that names a copyright: not one that speaks of copyright notices, holders, owners or law.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©]*(?:copyright\b(?![\"”,.;-]+ *(?:\p{L}|$)| *(?:notice|holder|owner|law|licen[sc]e|interest|disclaimer|permission"
    r"|resulting|statement|treat|doctrine|(?:and|or|of|on|in|is|are|if|the (?:software|program|library))\b))|©|(?<=\()c\){item})[^\n]*$"
)
#: A first paragraph that only names the licence, with its version and address.
TITLE = r"\A[^\p{L}\p{N}]*[^\n]{0,60}\blicen[sc]e\b[^\n.;,]{0,40}(?:\n[^\p{L}\p{N}\n]*(?:version|https?:)[^\n]{0,60})*[^\p{L}\p{N}\n]*\n[^\p{L}\p{N}\n]*\n"
#: Canonical wordings in which projects put their own names, or an address that has changed.
NAMED = (
    (r"neither the names? of .{1,150}? may be used to endorse", "neither the name of the copyright holder nor the names of its contributors may be used to endorse"),
    (r"software is provided by .{1,150}? as is and any express", "software is provided by the copyright holders and contributors as is and any express"),
    (r"in no event shall .{1,150}? be liable for any", "in no event shall the copyright holder be liable for any"),
    (r"provided as is and .{1,100}? disclaims? all warranties", "provided as is and the author disclaims all warranties"),
    (r"gnomovision version 69 copyright c \w+ name of author", "gnomovision version 69"),
    (r"\b(?:51 franklin|59 temple|675 mass) .{1,60}? usa\b", " "),
    (r" +", " "),
)
#: What is left of a title and copyright lines at the start of a canonical text, if they were wrapped.
PREAMBLE = (
    r"\A *(?:(?:gnu|apache) (?:\p{L}+ ){0,4}?license version )?"
    r"(?:\d+ |\p{L}+ (?=\d{4} )|copyright |c (?=\d)|free software foundation |inc |http www apache org licenses )*"
)


def canonical_text(text: str | Column) -> Column:
    """Lower-case a text and drop its title, copyright lines, punctuation and differences in spelling and names."""
    text = F.lower(F.coalesce(text, F.lit("")))
    # After an item (b), a line with (c) is the next item unless a year follows.
    lines = F.when(F.contains(text, F.lit("(b)")), F.lit(COPYRIGHT_LINE.replace("{item}", r"(?= *\d)"))).otherwise(F.lit(COPYRIGHT_LINE.replace("{item}", "")))
    text = F.regexp_replace(F.regexp_replace(text, "\r\n?", "\n"), lines, " ")
    text = F.regexp_replace(F.concat(text, F.lit("\n\n")), TITLE, " ")
    text = F.regexp_replace(F.regexp_replace(text, r"\ball rights reserved\b", " "), r"[^\p{L}\p{N}]+", " ")
    for old, new in EQUIVALENTS:
        text = F.replace(text, F.lit(old), F.lit(new))
    for wording, new in NAMED:
        text = F.regexp_replace(text, wording, new)
    return F.trim(F.regexp_replace(text, PREAMBLE, ""))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences that come with the library: `license_id` and `text`, one row per published form."""
    return spark.createDataFrame(published_forms(), "license_id string, text string")


def license_matches(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Name the licence that each document's whole text is.

    `docs` has `doc_id` and `text`; `licenses` has `license_id` and `text`, and may have
    several texts for one licence; other columns are ignored. Returns one row per document: `doc_id`, the `digest` of its canonical text, and
    `license_id`, null if no licence has that digest. Of licences with equal canonical texts, the
    least identifier counts. Texts without letters or digits match nothing. Only digests are
    joined.
    """
    digest = F.sha2(canonical_text("text"), 256)
    known = (
        licenses.select("license_id", digest.alias("known"), F.length(canonical_text("text")).alias("n")).where("n > 0")
        .groupBy("known").agg(F.min("license_id").alias("license_id"))
    )
    found = docs.select("doc_id", digest.alias("digest"))
    return found.join(known, F.col("digest") == F.col("known"), "left").select("doc_id", "digest", "license_id")
