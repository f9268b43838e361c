import numpy as np
import pytest

from cellsieve.operators import projection
from cellsieve.plans import tokens
from tests.helpers import read_table_rows


@pytest.mark.parametrize("tables", ["awkward_dir", "small_dir"])
def test_pca_projection_matches_numpy_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = {
        row["vec_id"]: np.array(row["embedding"] or [], float)
        for row in read_table_rows(data_dir, "embeddings")
    }
    valid_ids = sorted(
        i for i, v in vectors.items() if len(v) == 64 and np.isfinite(v).all()
    )
    centred = np.array([vectors[i] for i in valid_ids])
    centred -= centred.mean(axis=0)
    axes = [
        axis * np.sign(max(axis, key=abs)) for axis in np.linalg.svd(centred).Vh[:2]
    ]
    result_pdf = (
        tokens.embedding_projection_2d(spark, data_dir).toPandas().sort_values("vec_id")
    )
    assert result_pdf.vec_id.tolist() == valid_ids
    np.testing.assert_allclose(
        result_pdf[["x", "y"]], centred @ np.transpose(axes), atol=1e-9
    )


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_identical_vectors_project_to_finite_coordinates(spark, count):
    df = spark.range(count).selectExpr("id", "array(1F, 2F, 3F) AS embedding")
    assert (
        projection.with_pca_projection(df, 3).where("abs(x) + abs(y) < 1e6").count()
        == count
    )
