"""Picture-message jobs: attachment status, likelihood counts, top annotations and
reply texts.  Webhook retries repeat a message exactly, so each message_sid counts once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurework.operators import annotations as an
from featurework.session import read_table


def messages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "messages").dropDuplicates(["message_sid"])


def message_attachment_status(spark: SparkSession, root: str) -> DataFrame:
    """'no_media', 'unsupported' or 'accepted' by the first attachment, with its URL."""
    status = an.attachment_status()
    return messages(spark, root).select(
        "message_sid", status.alias("status"),
        F.when(status == "accepted", F.get(F.col("media"), 0).getField("url")).alias("media_url"))


def message_likelihood_counts(spark: SparkSession, root: str) -> DataFrame:
    """Faces per emotion and positive level among the first 10, zeros included."""
    entries = [F.struct(F.lit(e).alias("emotion"), F.lit(lv).alias("likelihood"),
                        an.face_count(F.col("faces"), e, lv).alias("faces"))
               for e in an.EMOTIONS for lv in an.LEVELS]
    return messages(spark, root).where(F.col("faces").isNotNull()) \
        .select("message_sid", F.inline(F.array(*entries)))


def message_top_annotations(spark: SparkSession, root: str) -> DataFrame:
    """Up to 3 labels, 1 logo (highest score first) and the first 10 faces per message."""
    m = messages(spark, root)

    def kind_rows(kind: str, arr):
        return F.transform(arr, lambda x, i: F.struct(
            F.lit(kind).alias("kind"), (i + 1).cast("int").alias("rank"),
            x["description"].alias("description"), x["score"].alias("score")))

    faces = F.transform(F.slice(F.col("faces"), 1, an.MAX_FACES), lambda f, i: F.struct(
        F.lit("face").alias("kind"), (i + 1).cast("int").alias("rank"),
        F.lit(None).cast("string").alias("description"), F.lit(None).cast("double").alias("score")))
    labels = F.when(F.col("labels").isNotNull(), kind_rows("label", an.ranked(F.col("labels"), an.MAX_LABELS)))
    logos = F.when(F.col("logos").isNotNull(), kind_rows("logo", an.ranked(F.col("logos"), an.MAX_LOGOS)))
    all_rows = F.concat(F.coalesce(labels, F.array()), F.coalesce(logos, F.array()),
                        F.coalesce(faces, F.array()))
    return m.select("message_sid", F.inline(all_rows))


def message_reply_texts(spark: SparkSession, root: str) -> DataFrame:
    """The reply sent for each message."""
    return messages(spark, root).select("message_sid", an.reply().alias("reply"))


MESSAGE_ATTACHMENT_STATUS_SQL = """
WITH m AS (SELECT DISTINCT ON (message_sid) * FROM messages)
SELECT message_sid,
  CASE WHEN num_media = 0 OR media IS NULL OR len(media) = 0 THEN 'no_media'
       WHEN media[1].content_type IN ('image/jpeg', 'image/png', 'image/jpg') THEN 'accepted'
       ELSE 'unsupported' END AS status,
  CASE WHEN NOT (num_media = 0 OR media IS NULL OR len(media) = 0)
        AND media[1].content_type IN ('image/jpeg', 'image/png', 'image/jpg')
       THEN media[1].url END AS media_url
FROM m
"""

_DEDUP_SQL = "WITH m AS (SELECT DISTINCT ON (message_sid) * FROM messages)"

_FACE_FIELD_SQL = ("CASE e.emotion WHEN 'joy' THEN f.joy_likelihood WHEN 'anger' THEN f.anger_likelihood "
                   "WHEN 'sorrow' THEN f.sorrow_likelihood ELSE f.surprise_likelihood END")

MESSAGE_LIKELIHOOD_COUNTS_SQL = _DEDUP_SQL + f""",
e AS (SELECT unnest(['joy', 'anger', 'sorrow', 'surprise']) AS emotion),
l AS (SELECT unnest(['VERY_LIKELY', 'LIKELY', 'POSSIBLE']) AS likelihood)
SELECT m.message_sid, e.emotion, l.likelihood,
  CAST(len(list_filter(m.faces[1:10], lambda f: {_FACE_FIELD_SQL} = l.likelihood)) AS BIGINT) AS faces
FROM m, e, l WHERE m.faces IS NOT NULL
"""

MESSAGE_TOP_ANNOTATIONS_SQL = _DEDUP_SQL + """,
lab AS (SELECT message_sid, unnest(labels) AS x, generate_subscripts(labels, 1) AS pos
        FROM m WHERE labels IS NOT NULL),
logo AS (SELECT message_sid, unnest(logos) AS x, generate_subscripts(logos, 1) AS pos
         FROM m WHERE logos IS NOT NULL),
face AS (SELECT message_sid, generate_subscripts(faces, 1) AS pos FROM m WHERE faces IS NOT NULL),
rl AS (SELECT message_sid, 'label' AS kind,
         row_number() OVER (PARTITION BY message_sid ORDER BY x.score DESC NULLS LAST, x.description, pos) AS rank,
         x.description AS description, x.score AS score FROM lab),
rg AS (SELECT message_sid, 'logo' AS kind,
         row_number() OVER (PARTITION BY message_sid ORDER BY x.score DESC NULLS LAST, x.description, pos) AS rank,
         x.description AS description, x.score AS score FROM logo)
SELECT message_sid, kind, CAST(rank AS INTEGER) AS rank, description, score FROM rl WHERE rank <= 3
UNION ALL SELECT message_sid, kind, CAST(rank AS INTEGER), description, score FROM rg WHERE rank <= 1
UNION ALL SELECT message_sid, 'face', CAST(pos AS INTEGER), NULL, NULL FROM face WHERE pos <= 10
"""


def _ranked_sql(col: str, n: int, prefix: str) -> str:
    keyed = (f"list_transform(coalesce({col}, []), lambda x, i: {{'k': coalesce(-x.score, 'inf'::DOUBLE), "
             f"'d': x.description, 'i': i, 'score': x.score, 'description': x.description}})")
    return (f"array_to_string(list_transform(list_sort({keyed})[1:{n}], lambda x: "
            f"chr(10) || '{prefix}' || CAST(x.score AS VARCHAR) || ' for ' || x.description), '')")


def _faces_sql() -> str:
    words = {"VERY_LIKELY": "very likely", "LIKELY": "likely", "POSSIBLE": "possibly"}
    parts = []
    for level in ("VERY_LIKELY", "LIKELY", "POSSIBLE"):
        for emotion in ("joy", "anger", "sorrow", "surprise"):
            n = f"len(list_filter(coalesce(faces, [])[1:10], lambda f: f.{emotion}_likelihood = '{level}'))"
            parts.append(f"CASE WHEN {n} > 0 THEN chr(10) || 'We found ' || CAST({n} AS VARCHAR) || "
                         f"' people who are {words[level]} experiencing {emotion}' ELSE '' END")
    return " || ".join(parts)


MESSAGE_REPLY_TEXTS_SQL = _DEDUP_SQL + f""",
t AS (SELECT *, {_ranked_sql('labels', 3, 'Score is ')} || {_ranked_sql('logos', 1, 'Logo score is ')}
          || {_faces_sql()} AS body FROM m)
SELECT message_sid,
  CASE WHEN num_media = 0 OR media IS NULL OR len(media) = 0 THEN 'No media attachments found.'
       WHEN coalesce(media[1].content_type IN ('image/jpeg', 'image/png', 'image/jpg'), false) = false
         THEN 'We are not able to process this type of attachment.'
       WHEN body = '' THEN ' No labels found.' ELSE body END AS reply
FROM t
"""

MESSAGE_REPLY_STREAM_SQL = MESSAGE_REPLY_TEXTS_SQL.replace(
    "SELECT message_sid,\n  CASE WHEN num_media", "SELECT message_sid, received_at,\n  CASE WHEN num_media")
