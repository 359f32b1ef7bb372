"""Classifiers by held-out accuracy and near-duplicates by brute force, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from featurework.llm import components, language, near_duplicates, quality_model, tables

WORDS = {"en": "the of and to in is that it was for on with as his they be at one have this".split(),
         "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
         "fi": "ja on ei se että hän oli joka mutta niin kun ovat sen tämä myös kuin hänen jos nyt vain".split()}


def test_languages_of_held_out_texts(spark):
    random.seed(5)
    rows = [(i, " ".join(random.choices(WORDS[lang], k=random.randint(3, 80))), lang)
            for i, lang in enumerate(random.choices(list(WORDS), weights=[6, 3, 1], k=900))]
    table = spark.createDataFrame(rows + [(9000, "the", None), (9001, None, "en")], "doc_id long, text string, lang string")
    model = language.fit_languages(table.where("doc_id < 600 or doc_id >= 9000"))
    got = table.where("doc_id between 600 and 899").select("lang", language.language(F.col("text"), model).alias("p"))
    right = [x.lang == x.p.lang for x in got.collect()]
    assert sum(right) >= 0.97 * len(right)


def test_a_rare_language_is_learnt_from_a_bounded_sample(spark):
    made = random.Random(12)
    rows = [(i, " ".join(made.choices(WORDS[lang], k=30)), lang)
            for i, lang in enumerate(["fi"] * 20 + ["de"] * 8000 + ["en"] * 12000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = tables.bounded_sample_by(table, "doc_id", "lang", 600)
    count = {x.lang: x["count"] for x in sample.groupBy("lang").count().collect()}
    assert sample.columns == table.columns and count["fi"] == 20 and 400 < sum(count.values()) <= 600
    model = language.fit_languages(table.where("doc_id % 2 = 0"), 600)
    got = table.where("doc_id % 2 = 1 and doc_id < 60").select("lang", language.language(F.col("text"), model).alias("p"))
    assert all(x.lang == x.p.lang for x in got.collect())
    nameless = table.withColumn("lang", F.lit(None).cast("string"))
    assert tables.bounded_sample_by(nameless, "doc_id", "lang", 600).count() == 0


def test_texts_without_letters_have_no_language(spark):
    table = spark.createDataFrame([(1, "the"), (2, None), (3, ""), (4, "12 !?")], "doc_id long, text string")
    model = language.fit_languages(table.withColumn("lang", F.lit("en")))
    got = table.select("doc_id", language.language(F.col("text"), model).alias("p")).collect()
    assert {x.doc_id: x.p.lang for x in got} == {1: "en", 2: "und", 3: "und", 4: "und"}
    nothing = language.fit_languages(table.withColumn("lang", F.lit(None).cast("string")))
    assert table.select(language.language(F.col("text"), nothing).alias("p")).where("p.lang = 'und'").count() == 4


def test_quality_of_held_out_texts(spark):
    random.seed(6)
    def text(good):
        words = random.choices(WORDS["en"], k=random.randint(5, 90))
        return " ".join(words if good else [w + random.choice("#*$") for w in words])
    rows = [(i, text(i % 5 > 0), int(i % 5 > 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality").unionByName(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int"))
    model = quality_model.fit_quality(table.drop("quality"), labels, F.col("doc_id") >= 400)
    got = table.where("doc_id >= 400").select("quality", quality_model.quality_score(F.col("text"), model).alias("p")).collect()
    right = [(x.p >= quality_model.GOOD) == bool(x.quality) for x in got]
    assert sum(right) >= 0.97 * len(right)
    odd = spark.createDataFrame([(None,), ("",), ("x " * 30_000,)], "text string")
    assert all(0 <= x.p <= 1 for x in odd.select(quality_model.quality_score(F.col("text"), model).alias("p")).collect())


def test_pair_sum_equals_all_pairs():
    model = quality_model.FactorisationMachine()
    texts = pa.array(["one two three four", "five"])
    model.fit(texts, np.array([1.0, 0.0]), epochs=2)
    batch = quality_model.features(texts)
    for i, score in enumerate(model.scores(batch)):
        at = slice(batch.first[i], batch.first[i] + batch.counts[i])
        numbers = np.clip((batch.numbers[i] - model.middle) / model.spread, -8, 8)
        rows = np.vstack([model.parts["words"][batch.words[at]] / np.sqrt(batch.counts[i]), model.parts["numbers"] * numbers[:, None]])
        total = float(model.parts["bias"][0]) + rows[:, 0].sum() + sum(
            rows[a, 1:] @ rows[b, 1:] for a in range(len(rows)) for b in range(a))
        assert abs(score - 1 / (1 + np.exp(-total))) < 1e-4


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    got = {x.node: x.root for x in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    want = {i: 1 for i in range(2, 41)} | {i: 100 for i in range(101, 140)} | {301: 300}
    assert {node: root for node, root in got.items() if node != root} == want


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def test_classes_join_what_is_alike(spark):
    random.seed(8)
    texts = {}
    for group in range(12):
        words = [f"w{random.randrange(5000)}" for _ in range(300)]
        for copy in range(6):
            edited = list(words)
            for _ in range(copy * 3):
                edited[random.randrange(300)] = f"x{random.randrange(10**6)}"
            texts[100 * group + copy] = " ".join(edited)
    texts |= {5000: None, 5001: "", 5002: "short text", 5003: "short text", 5004: "short texts", 5005: texts[0]}
    rows = [(i, text, "own") for i, text in texts.items()] + [(5002, "short text", "own"), (None, "short text", "own")]
    table = spark.createDataFrame(rows, "doc_id long, text string, copy string")
    got = near_duplicates.near_duplicate_classes(table).collect()
    assert len(got) == len(rows)
    classes = {x.doc_id: x.class_id for x in got}
    sets = {i: shingle_set(text) for i, text in texts.items()}
    for i in texts:
        for j in texts:
            whole = len(sets[i] | sets[j])
            alike = len(sets[i] & sets[j]) / whole if whole else 1
            if alike >= near_duplicates.SIMILAR:
                assert classes[i] == classes[j], (i, j, alike)
            if alike < 0.3:
                assert classes[i] != classes[j]
    left = near_duplicates.without_near_duplicates(table)
    assert left.columns == table.columns
    assert sorted(x.doc_id for x in left.where("doc_id is not null").collect()) == sorted(set(classes.values()) - {None})
    assert near_duplicates.near_duplicate_classes(table.limit(0)).count() == 0


def test_pairs_are_found_among_many_texts_of_one_template(spark):
    random.seed(9)
    template, texts = [f"t{i}" for i in range(176)], []
    for family in range(150):
        words = template + [f"f{family}w{i}" for i in range(24)]
        texts.append(" ".join(words))
        for place in range(13):
            words[place] = f"e{family}p{place}"
        texts.append(" ".join(words))
    # Copies of a family are not neighbours in the order of ids.
    table = spark.createDataFrame([(i % 2 * 1000 + i // 2, text) for i, text in enumerate(texts)], "doc_id long, text string")
    classes = {x.doc_id: x.class_id for x in near_duplicates.near_duplicate_classes(table).collect()}
    assert classes == {i + copy: i for i in range(150) for copy in (0, 1000)}


def test_samples_are_bounded_and_repeatable(spark):
    rows = spark.range(5000).withColumnRenamed("id", "doc_id")
    first = {x.doc_id for x in tables.bounded_sample(rows, "doc_id", 500).collect()}
    again = {x.doc_id for x in tables.bounded_sample(rows.repartition(7), "doc_id", 600).collect()}
    assert 400 < len(first) <= 500 and len(first & again) > 0.9 * len(first)
    assert rows.where("doc_id < 10").transform(lambda x: tables.bounded_sample(x, "doc_id", 500)).count() == 10


def test_only_texts_with_a_candidate_are_moved(spark):
    documents = spark.range(0, 20_000).select(F.col("id").alias("doc"), F.lit("a text").alias("text"))
    wanted = spark.createDataFrame([(x,) for x in [*range(0, 20_000, 200), 0, 0, None]], "node long")
    found = [x.doc for x in near_duplicates.marked(documents, "doc", wanted).collect()]
    assert {*range(0, 20_000, 200)} <= {*found} and len(found) == len({*found}) < 110
