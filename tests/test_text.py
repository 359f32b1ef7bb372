from collections import Counter

from featurework.operators import text as tx

# A made-up corpus for the test, with a non-breaking space, accents and repeats.
TEXTS = ["the cat sat on the mat", "the cat ran", "über alles über", "", "aaaa aaaab"]


def brute_vocab(texts, size, max_len):
    counts = Counter(w for t in texts for w in t.split())
    weight = Counter()
    for w, c in counts.items():
        for i in range(len(w)):
            for n in range(1, max_len + 1):
                if i + n <= len(w):
                    weight[w[i:i + n]] += c
    chars = sorted(p for p in weight if len(p) == 1)
    subs = sorted((p for p in weight if len(p) > 1), key=lambda p: (-weight[p], p))
    subs = subs[:max(0, size - len(chars))]
    vocab = {p: i for i, p in enumerate(chars)}
    vocab.update({p: len(chars) + i for i, p in enumerate(subs)})
    return {p: (i, weight[p]) for p, i in vocab.items()}


def test_vocab_and_encoding_match_brute_force(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "k int, text string")
    vocab = tx.subword_vocab(tx.word_counts(df, "text"), size=20, max_len=4)
    got = {r["piece"]: (r["id"], r["weight"]) for r in vocab.collect()}
    want = brute_vocab(TEXTS, 20, 4)
    assert got == want
    enc = {r["k"]: r["ids"] for r in tx.encode_texts(df, ["k"], "text", vocab).collect()}
    greedy = tx.greedy_encoder({p: i for p, (i, _) in want.items()}, 4)
    for k, t in enumerate(TEXTS):
        assert enc[k] == [i for w in t.split() for i in greedy(w)]
    assert enc[3] == []
