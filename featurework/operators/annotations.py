"""Inbound picture messages: attachment status, face likelihood counts, top
annotations and reply texts.

Everything works on the nested arrays of one message with higher-order functions,
so a message is handled in one projection with no shuffle beyond de-duplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Image types the service accepts (exact content-type text).
ACCEPTED_TYPES = ["image/jpeg", "image/png", "image/jpg"]
# Emotions reported per face, in reply order.
EMOTIONS = ["joy", "anger", "sorrow", "surprise"]
# Positive likelihood levels and the words used for them in replies.
LEVELS = ["VERY_LIKELY", "LIKELY", "POSSIBLE"]
LEVEL_WORDS = {"VERY_LIKELY": "very likely", "LIKELY": "likely", "POSSIBLE": "possibly"}
MAX_LABELS, MAX_LOGOS, MAX_FACES = 3, 1, 10
NO_MEDIA_TEXT = "No media attachments found."
UNSUPPORTED_TEXT = "We are not able to process this type of attachment."
EMPTY_TEXT = " No labels found."


def has_media(num_media: str = "num_media", media: str = "media") -> Column:
    return (F.col(num_media) != 0) & F.col(media).isNotNull() & (F.size(media) > 0)


def first_type(media: str = "media") -> Column:
    return F.get(F.col(media), 0).getField("content_type")


def attachment_status(allowed: Sequence[str] = ACCEPTED_TYPES) -> Column:
    """'no_media', 'accepted' or 'unsupported', judged by the first attachment only."""
    ok = F.coalesce(first_type().isin(list(allowed)), F.lit(False))
    return F.when(~has_media(), F.lit("no_media")).when(ok, F.lit("accepted")) \
        .otherwise(F.lit("unsupported"))


def face_count(faces: Column, emotion: str, level: str, limit: int = MAX_FACES) -> Column:
    """Faces among the first ``limit`` whose ``emotion`` likelihood is exactly ``level``."""
    first = F.slice(F.coalesce(faces, F.array()), 1, limit)
    return F.size(F.filter(first, lambda f: f[f"{emotion}_likelihood"] == F.lit(level))).cast("long")


def ranked(arr: Column, n: int) -> Column:
    """The ``n`` highest-scoring (description, score) entries, ties by description then
    array position."""
    keyed = F.transform(F.coalesce(arr, F.array()), lambda x, i: F.struct(
        F.coalesce(-x["score"], F.lit(float("inf"))).alias("k"), x["description"].alias("d"),
        i.alias("i"), x["score"].alias("score"), x["description"].alias("description")))
    return F.slice(F.array_sort(keyed), 1, n)


def number_text(c: Column) -> Column:
    """Shortest decimal text of a double that reads back as the same value."""
    text = c.cast("string")
    # Spark writes 0.0005 as 5.0E-4 and 0.00005 as 5.0E-5; below 0.0001 an exponent of two digits stays.
    digits, exponent = F.regexp_replace(F.substring_index(text, "E", 1), r"\.0$", ""), F.substring_index(text, "E", -1)
    small = F.when(exponent == "-4", F.regexp_replace(F.replace(digits, F.lit("."), F.lit("")), "^(-?)", "$10.000")).otherwise(
        F.concat(digits, F.lit("e-"), F.lpad(F.replace(exponent, F.lit("-"), F.lit("")), 2, "0")))
    return F.when(text.contains("E-"), small).otherwise(text)


def reply_text(labels: str = "labels", logos: str = "logos", faces: str = "faces") -> Column:
    """The reply for an accepted picture: top labels, best logo, then face counts."""
    lab = F.array_join(F.transform(ranked(F.col(labels), MAX_LABELS), lambda x: F.concat(
        F.lit("\nScore is "), number_text(x["score"]), F.lit(" for "), x["description"])), "")
    logo = F.array_join(F.transform(ranked(F.col(logos), MAX_LOGOS), lambda x: F.concat(
        F.lit("\nLogo score is "), number_text(x["score"]), F.lit(" for "), x["description"])), "")
    parts = []
    for level in LEVELS:
        for emotion in EMOTIONS:
            n = face_count(F.col(faces), emotion, level)
            parts.append(F.when(n > 0, F.concat(
                F.lit("\nWe found "), n.cast("string"),
                F.lit(f" people who are {LEVEL_WORDS[level]} experiencing {emotion}"))))
    text = F.concat_ws("", lab, logo, *parts)
    return F.when(F.length(text) == 0, F.lit(EMPTY_TEXT)).otherwise(text)


def reply(allowed: Sequence[str] = ACCEPTED_TYPES) -> Column:
    status = attachment_status(allowed)
    return F.when(status == "no_media", F.lit(NO_MEDIA_TEXT)) \
        .when(status == "unsupported", F.lit(UNSUPPORTED_TEXT)).otherwise(reply_text())
