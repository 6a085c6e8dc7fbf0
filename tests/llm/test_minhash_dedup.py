"""Near-duplicates by word shingles against a comparison of all pairs. All texts are made up for the tests."""

import os
import random
import re

import pytest

from tributary.llm import minhash_dedup
from tributary.llm.frames import read_documents
from tributary.llm.odd_sketches import band_keys, common_counts, may_be_near, odd_sketch, shingle_set


def shingles_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def grouped(texts: dict[int, str]) -> dict[int, tuple]:
    """Brute force: (set size, smallest id reachable over links) per document."""
    sets = {i: shingles_of(t) for i, t in texts.items()}
    holders = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j < i}:
            if find(i) != find(j) and 100 * len(s & sets[j]) >= 85 * len(s | sets[j]):
                root[max(find(i), find(j))] = min(find(i), find(j))
    return {i: (len(sets[i]), find(i)) for i in texts}


def found(df):
    rows = df.collect()
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in rows}


def copies(seed: int, n: int, words: int, edits: int) -> list[str]:
    """Texts with up to ``edits`` changed words each."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(3000)}" for _ in range(words)]
    made = []
    for _ in range(n):
        text = list(base)
        for _ in range(rng.randrange(edits + 1)):
            text[rng.randrange(words)] = f"n{rng.randrange(10 ** 6)}"
        made.append(" ".join(text))
    return made


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_groups_equal_brute_force(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    texts = {r.doc_id: r.text for r in read_documents(spark, folder).select("doc_id", "text").collect()}
    assert found(minhash_dedup.document_near_copies(spark, folder)) == grouped(texts)


def test_large_groups_and_odd_rows(spark, monkeypatch):
    # Small blocks, so that the groups span several.
    monkeypatch.setattr(minhash_dedup, "SKETCH_BLOCK", 40)
    monkeypatch.setattr(minhash_dedup, "TEXT_BLOCK", 30)
    texts = copies(1, 150, 120, 8) + copies(2, 60, 30, 1) + copies(3, 20, 5000, 150) + [
        None, "", " \t", "one two", "One  TWO\n", "one two three", "a b c d e", "a b c d e a b c d e a b c d e", "É x y z w", "é x y z w"]
    texts = dict(enumerate(texts))
    rows = [(i, t, 0, "x") for i, t in texts.items()] + [(3, texts[3], 1, "y"), (None, texts[4], 1, "y")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, code int, family string")
    result = minhash_dedup.near_duplicates(documents)
    assert result.count() == len(rows)
    assert result.where("doc_id is null and kept").count() == 1
    assert found(result.where("doc_id is not null")) == grouped(texts)
    assert minhash_dedup.near_duplicates(documents.limit(0)).count() == 0


def test_sketches_pass_links_and_stop_others():
    for words in (12, 150, 900, 6000):
        sets = [shingle_set(t, 5) for t in copies(words, 60, words, words // 12)]
        common, sketches = common_counts(sets), [odd_sketch(s) for s in sets]
        bands = [set(band_keys(s).tolist()) for s in sets]
        for i in range(60):
            for j in range(i):
                assert common[i, j] == len(set(sets[i].tolist()) & set(sets[j].tolist()))
                size = len(sets[i]) + len(sets[j])
                similarity = common[i, j] / (size - common[i, j])
                apart = (int.from_bytes(sketches[i][1]) ^ int.from_bytes(sketches[j][1])).bit_count()
                near = bool(may_be_near(apart, sketches[i][0] + sketches[j][0], size, 0.85))
                if similarity >= 0.85:
                    assert near and bands[i] & bands[j]
                elif similarity < 0.6 and words > 100:
                    assert not near
