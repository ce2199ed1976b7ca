"""Word vectors are broadcast by their size in memory, not by their number."""

from tonelex.operators.features import broadcast_vectors


def test_only_small_vector_tables_are_broadcast(spark):
    vectors = spark.createDataFrame([(f"w{i}", [0.5] * 100) for i in range(10)], "term string, vector array<double>")

    def marked(most_bytes):
        return "broadcast" in broadcast_vectors(vectors, most_bytes)._jdf.queryExecution().analyzed().toString()

    assert marked(10 * (64 + 2 + 800)) and not marked(10 * (64 + 2 + 800) - 1)
    assert broadcast_vectors(vectors.limit(0)).count() == 0
