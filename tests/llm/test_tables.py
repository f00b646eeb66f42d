"""Archives, vector searches and quality scores on small rows, odd ones included."""

import base64
import hashlib

import numpy as np
import pytest

from revlake.llm import neighbour_search, product_search, quality, web_archives


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(1)
    rows = [(i, random.standard_normal(20).tolist()) for i in range(200)]
    rows += [(200, None), (201, []), (202, [float("nan")] * 20), (203, [None] * 20), (204, rows[0][1]), (205, [1.0, 2.0]), (206, [0.0] * 20)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


def whole(vectors):
    rows = [(row.vec_id, row.embedding) for row in vectors.collect() if row.embedding and len(row.embedding) == 20]
    rows = [(key, vector) for key, vector in rows if all(x is not None and np.isfinite(x) for x in vector)]
    return np.array([key for key, _ in rows]), np.array([vector for _, vector in rows])


def test_products_equal_brute_force(vectors):
    keys, matrix = whole(vectors)
    matrix = np.floor(256 * matrix)
    found = product_search.top_products(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    expected = set()
    for query in keys[keys % 50 == 0]:
        scores = matrix @ matrix[keys == query][0]
        order = [i for i in np.lexsort((keys, -scores)) if keys[i] != query][:5]
        expected |= {(query, rank, keys[i], scores[i]) for rank, i in enumerate(order, 1)}
    assert {tuple(row) for row in found} == expected


def test_small_tables_get_their_true_neighbours(vectors):
    keys, matrix = whole(vectors)
    keys, matrix = keys[matrix.any(axis=1)], matrix[matrix.any(axis=1)]
    for row in neighbour_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), 4).collect():
        if row.query_id in keys:
            distances = np.sqrt(((matrix - matrix[keys == row.query_id][0]) ** 2).sum(axis=1))
            order = [i for i in np.lexsort((keys, distances)) if keys[i] != row.query_id]
            assert (row.vec_id, row.score) == (keys[order[row.rank - 1]], pytest.approx(distances[order[row.rank - 1]]))
    assert neighbour_search.nearest(vectors.limit(0), vectors.limit(0), 4).count() == 0


@pytest.mark.parametrize("rows", [4200, 9000])
def test_tables_above_the_sample_give_every_query_enough_near_neighbours(spark, rows):
    random = np.random.default_rng(rows)
    matrix = random.standard_normal((40, 24))[random.integers(0, 40, rows)] + 0.5 * random.standard_normal((rows, 24))
    vectors = spark.createDataFrame(list(enumerate(matrix.tolist())), "vec_id long, embedding array<double>")
    found = {}
    for row in neighbour_search.nearest(vectors, vectors.where("vec_id % 100 = 0"), 10).collect():
        found.setdefault(row.query_id, set()).add(row.vec_id)
    assert len(found) == rows // 100 and {len(near) for near in found.values()} == {10}
    true = 0
    for query, near in found.items():
        distances = ((matrix - matrix[query]) ** 2).sum(axis=1)
        distances[query] = np.inf
        true += len(near & set(np.argsort(distances)[:10].tolist()))
    assert true >= 0.9 * 10 * len(found)


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a.example/", "<p>one</p>"), (1, None, "<p>one</p>"), (2, "http://b.example/", None), (4, "x", ""), (5, "y", "é" * 5000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    web_archives.write_archives(frame, f"{scratch}/archives")
    found = {int(row.page): row for row in web_archives.read_archives(spark, f"{scratch}/archives").collect()}
    assert {key: row.refers_to for key, row in found.items()} == {1: None, 2: None, 3: "1", 4: "2", 5: None}
    for key, _, html in pages:
        payload = (html or "").encode()
        assert found[key].payload_bytes == len(payload)
        assert found[key].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert found[key].payload is None if found[key].refers_to else bytes(found[key].payload) == payload
    web_archives.write_archives(frame.limit(0), f"{scratch}/none")
    assert web_archives.read_archives(spark, f"{scratch}/none").count() == 0


def test_quality_model_tells_junk_on_held_out_rows(spark):
    random = np.random.default_rng(4)
    rows = []
    for i in range(300):
        words = ["".join(random.choice(list("abcdefgh"), 5)) for _ in range(40)]
        rows.append((i, " ".join(word + "$%#" for word in words) if i % 4 == 0 else " ".join(words), int(i % 4 > 0)))
    frame = spark.createDataFrame([*rows, (300, None, None), (301, "", 1)], "doc_id long, text string, quality int")
    scores = {row.doc_id: row.score for row in quality.score(frame, quality.fit(frame.select("doc_id", "text"), frame)).collect()}
    assert np.mean([(scores[key] >= 0.5) == label for key, _, label in rows]) > 0.97
    assert 0 <= scores[300] == scores[301] <= 1
