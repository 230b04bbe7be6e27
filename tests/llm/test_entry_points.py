import re
from pathlib import Path

from effectframe import Table
from effectframe.llm.__main__ import main
from effectframe.llm.jobs import TOKENIZER
from effectframe.llm.tokens import resolve_tokenizer_path
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.llm.corpus import write_table
from tests.llm.plain import sha256


def test_cli_job_writes_output_table(spark, sample_dir, tmp_path):
    main(["report_licenses", "--data", sample_dir, "--output", str(tmp_path)])
    assert Table(spark, str(tmp_path)).read().count() == len(
        brute_force.table(sample_dir, "documents")
    )


def test_cli_checks_pages_against_blocklist_table(spark, tmp_path):
    # Synthetic URLs.
    pages = [
        (1, "https://www.Spam.example/a?utm_source=mail"),
        (2, "https://spam.example/b"),
        (3, None),
    ]
    write_table(
        tmp_path, "pages", create_local_df(spark, pages, "page_id long, url string")
    )
    write_table(
        tmp_path,
        "blocklist",
        create_local_df(spark, [("http://spam.example/a",)], "url string"),
    )
    main(
        ["report_blocked_pages", "--data", str(tmp_path), "--output", f"{tmp_path}/out"]
    )
    expected = [
        (1, "spam.example/a", "block"),
        (2, "spam.example/b", "allow"),
        (3, None, "allow"),
    ]
    assert_rows_equal(Table(spark, f"{tmp_path}/out").read(), expected)


def test_cli_renders_chats_from_events_table(spark, tmp_path):
    # A synthetic assistant response, streamed in two chunks.
    events = [
        (1, 0, 0, 1, "delta", None, "lo"),
        (1, 0, 0, 0, "start", "assistant", "Hel"),
    ]
    schema = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
    write_table(tmp_path, "chat_events", create_local_df(spark, events, schema))
    main(["render_chats", "--data", str(tmp_path), "--output", f"{tmp_path}/out"])
    assert_rows_equal(
        Table(spark, f"{tmp_path}/out").read().select("text"),
        [("<|turn|>assistant<|text|>Hello<|end|>",)],
    )
    main(["report_chats", "--data", str(tmp_path), "--output", f"{tmp_path}/report"])
    expected_row = 1, 1, sha256("assistant\nHello\n"), 5, sha256("Hello"), 37
    assert_rows_equal(Table(spark, f"{tmp_path}/report").read(), [expected_row])


def extract_readme_example(module):
    readme = (Path(__file__).parents[2] / "README.md").read_text()
    (example,) = (
        code
        for code in re.findall(r"```python\n(.*?)```", readme, re.DOTALL)
        if f"llm.{module}" in code
    )
    return example


def test_readme_mixing_example_mixes_audits_and_whitens(spark, sample_dir, tmp_path):
    docs_df, embeddings_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "embeddings")
    )
    tampered_df = docs_df.replace("en", "xx", "lang")
    namespace = {
        "spark": spark,
        "folder": tmp_path,
        "docs": docs_df,
        "copy": tampered_df,
        "embeddings": embeddings_df,
    }
    exec(extract_readme_example("mixing"), namespace)
    assert namespace["altered"].count() == docs_df.filter("lang = 'en'").count() > 0
    assert (
        not namespace["shards"].isEmpty()
        and len(namespace["whitened"].first().whitened) == 32
    )


def test_readme_packing_example_respects_max_sequence_length(spark, sample_dir):
    namespace = {
        "docs": spark.read.parquet(f"{sample_dir}/documents.parquet"),
        "tokenizer_json": resolve_tokenizer_path(TOKENIZER),
    }
    exec(extract_readme_example("packing"), namespace)
    sequences = namespace["sequences"].collect()
    assert sequences and all(
        len(row.ids) == 4 * sum(row.lengths) <= 4 * 2048 for row in sequences
    )
