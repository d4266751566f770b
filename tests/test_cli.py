"""Tests for the CLI usage documented in the README."""

import pytest

from starsift.cli import COMMANDS, build_parser, main
from starsift.sources.resources import load_cleaner, load_scorer
from tests.building import texts
from tests.comparing import assert_matches_sql, assert_rows_equal


def run(command: str, **options: object) -> None:
    main(
        [
            command,
            *(
                arg
                for name, value in options.items()
                for arg in (f"--{name.replace('_', '-')}", str(value))
            ),
        ]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        build_parser().parse_args([command, "--help"])
    assert exc_info.value.code == 0
    assert f"starsift {command}" in capsys.readouterr().out


def test_lists_queries_and_writes_query_output(spark, small_dir, tmp_path, capsys):
    run("queries")
    assert "bank_summary" in capsys.readouterr().out
    run("query", name="bank_summary", data=small_dir, output=tmp_path)
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "bank_summary")), "bank_summary", small_dir
    )


def test_scoring_and_cleaning_use_imported_resources(spark, tmp_path):
    # Synthetic excerpts in the published formats.
    files = {
        "lexicon": "good\t0.1\t0.5\t[1, 2]\n( '}{' )\t1.6\t0.6\t[1, 2]\ngood\t2.0\t0.9\t[2, 2]\n",
        "cleaning_stop_words": "The\nnot\n\n",
        "keyword_stop_words": "very\n",
        "noun_index": "  1 Licence text\nfee n 2 2\nmouse n 4 3\n",
        "noun_exceptions": "mice mouse\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_text(content)
    resources_dir = str(tmp_path / "resources")

    run(
        "import-resources",
        output=resources_dir,
        **{name: tmp_path / name for name in files},
    )

    review_df = texts(spark, ["the mice fees not good"])
    analysed_df = load_cleaner(spark, resources_dir).clean(
        load_scorer(spark, resources_dir).score(review_df)
    )
    assert_rows_equal(
        analysed_df.drop("review"), [(-0.357, "negative", "mouse fee good")]
    )
