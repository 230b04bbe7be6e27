import re
from pathlib import Path


def test_readme_example_runs_and_recovers_known_effects(spark, tmp_path):
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    example = re.findall(r"```python\n(.*?)```", readme, re.DOTALL)[0]
    keys_df = spark.range(3000).selectExpr(
        "id AS sale_id", "id % 30 AS product_id", "id % 7 AS shop_id"
    )
    namespace = {
        "spark": spark,
        "folder": tmp_path,
        "sales": keys_df.selectExpr("*", "product_id + 2 * shop_id AS price"),
    }
    exec(example, namespace)
    assert (
        namespace["predictions"].selectExpr("max(abs(price - prediction))").first()[0]
        < 0.5
    )
