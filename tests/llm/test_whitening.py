import math

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quillwort.llm import jobs
from quillwort.llm.whitening import DistinctVectors, Whitening
from quillwort.plans.sizing import create_df_from_rows
from tests.llm.support import CONFLICTING_COLUMNS, add_conflicting_columns
from tests.support import get_data_dir, get_physical_plan, tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"
INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan] * 9, [0.0, -math.inf]]


def whiten_with_svd(train, inputs, n_components):
    """Return whitened inputs and explained variance ratios from an SVD of centred training data."""
    mean = train.mean(axis=0)
    _, singular, components = np.linalg.svd(train - mean, full_matrices=False)
    max_loadings = np.take_along_axis(
        components, abs(components).argmax(axis=1)[:, None], axis=1
    )
    whitened = (
        (inputs - mean)
        @ (components * np.sign(max_loadings)).T
        / singular
        * len(train) ** 0.5
    )
    return (
        whitened[:, :n_components],
        (singular**2 / (singular**2).sum())[:n_components],
    )


def write_embeddings(spark, tmp_path, vectors):
    df = add_conflicting_columns(
        create_df_from_rows(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors)))
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    return str(tmp_path)


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitening_matches_dense_svd(spark, count_copies, as_if_large):
    rng = np.random.default_rng(0)
    distinct = rng.normal(size=(120, 6)) @ rng.normal(size=(6, 6)) + 1e7
    matrix = np.vstack([distinct, np.repeat(distinct[:2], [60, 3], axis=0)])
    rows = [
        *enumerate([*matrix.tolist(), *INVALID_EMBEDDINGS]),
        (0, matrix[0].tolist()),
    ]
    df = add_conflicting_columns(create_df_from_rows(spark, EMBEDDINGS_SCHEMA, rows))
    vectors = DistinctVectors(df, "embedding")
    model = Whitening.fit(vectors, 4, count_copies)
    whitened_df = model.transform(vectors.table)
    assert whitened_df.count() == len(distinct)
    assert (
        model.identity_error(whitened_df, F.col("copies") if count_copies else F.lit(1))
        < 1e-9
    )

    joined_df = vectors.join_back(whitened_df.select("digest", "whitened"))
    assert joined_df.columns == [
        "vec_id",
        "embedding",
        *CONFLICTING_COLUMNS,
        "whitened",
    ]
    all_vectors = np.vstack([matrix[:1], matrix])
    whitened, explained = whiten_with_svd(
        all_vectors if count_copies else distinct, all_vectors, 4
    )
    assert np.allclose([row[-1] for row in tuples(joined_df)], whitened, atol=1e-6)
    assert np.allclose(model.explained, explained)


def test_whitened_components_job_matches_numpy_reference(spark):
    data_dir = get_data_dir("sf0.01")
    embeddings = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    quantized = (
        np.floor(64 * np.array(embeddings["embedding"].to_pylist())).astype(int)
        + 1_000_000
    )
    distinct = np.unique(quantized, axis=0)
    whitened, explained = whiten_with_svd(distinct, quantized, 16)
    deviation = ((len(distinct) * quantized - distinct.sum(axis=0)) ** 2).sum(axis=1)

    result_df = jobs.embedding_whitened_components(spark, data_dir)
    assert [dtype for _, dtype in result_df.dtypes[:4]] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    actual = result_df.toPandas().sort_values(["vec_id", "component"])
    assert actual.vec_id.tolist() == np.repeat(embeddings["vec_id"], 16).tolist()
    assert actual.component.tolist() == [*range(1, 17)] * len(quantized)
    assert set(actual.n) == {len(distinct)}
    assert actual.deviation.tolist() == np.repeat(deviation, 16).tolist()
    assert np.allclose(actual.whitened, whitened.ravel(), atol=1e-8)
    assert np.allclose(actual.explained, np.tile(explained, len(quantized)), rtol=1e-10)
    assert actual.identity_error.nunique() == 1 and actual.identity_error.max() < 1e-10


def test_saved_model_whitens_new_vectors_without_refitting(
    spark, tmp_path, monkeypatch
):
    train, test = np.split(
        np.random.default_rng(1).normal(size=(60, 3)) * [1, 5, 9], [50]
    )
    train_dir = write_embeddings(spark, tmp_path / "first", train.tolist())
    model_dir = str(tmp_path / "model")
    actual = tuples(
        jobs.whitened_embeddings(spark, train_dir, n_components=2, output=model_dir)
    )
    assert np.allclose([row[-1] for row in actual], whiten_with_svd(train, train, 2)[0])

    monkeypatch.delattr(Whitening, "fit")
    inputs = [*test.tolist(), [2.0], [2.0], [], *INVALID_EMBEDDINGS, [1.0] * 4]
    result_df = jobs.whitened_embeddings(
        spark, write_embeddings(spark, tmp_path, inputs), model=model_dir
    )
    assert result_df.columns == [
        "vec_id",
        "embedding",
        *CONFLICTING_COLUMNS,
        "whitened",
    ]
    assert "Exchange" not in get_physical_plan(result_df)
    actual = [row.whitened for row in result_df.orderBy("vec_id").collect()]
    padded = np.vstack([test, [2, 0, 0], [2, 0, 0], [0, 0, 0]])
    assert np.allclose(actual[:13], whiten_with_svd(train, padded, 2)[0])
    assert actual[13:] == [None] * 5


def test_two_distinct_vectors_span_one_component(spark, tmp_path):
    data_dir = write_embeddings(
        spark, tmp_path, [[1.0, 0.0], [1.001], [], *INVALID_EMBEDDINGS]
    )
    actual = tuples(jobs.embedding_whitened_components(spark, data_dir))
    expected = [(n, 1, 2, 64**2, sign, 1, 0) for n, sign in enumerate([1, 1, -1])]
    assert np.allclose(actual, expected)


def test_deviation_is_null_on_long_overflow(spark, tmp_path):
    data_dir = write_embeddings(spark, tmp_path, [[-1e12], [0.0], [1e12]])
    result_df = jobs.embedding_whitened_components(spark, data_dir)
    assert tuples(result_df.select("vec_id", "deviation")) == [
        (0, None),
        (1, 0),
        (2, None),
    ]


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS, [[]], [[0.1, 0.2]] * 3])
def test_zero_variance_yields_no_components(spark, tmp_path, vectors):
    data_dir = write_embeddings(spark, tmp_path, vectors)
    assert tuples(jobs.embedding_whitened_components(spark, data_dir)) == []
    whitened = [
        row.whitened for row in jobs.whitened_embeddings(spark, data_dir).collect()
    ]
    assert whitened == [None if vectors is INVALID_EMBEDDINGS else []] * len(vectors)
