"""CLI tests using a synthetic table that has the columns required by every command."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spendlake.llm.cli import main
from spendlake.llm.pii import KEY_ENV_VAR

SAMPLE_TEXT = "User: write to jo@example.org\nAssistant: no\nAll rights reserved"
TURN_STARTS = [{"line": 0, "role": "user"}, {"line": 1, "role": "assistant"}]
COMMAND_CASES = {
    "near-dedup --threshold 0.9": ("doc_id", [0]),
    "near-links": ("n_links", [1, 1]),
    "passage-dedup --width 4": ("n_removed", [0, 9]),
    "line-dedup": ("n_lines_removed", [0, 3]),
    "decontaminate {table} --spans": ("text", ["", ""]),
    "toxicity {table} 0.5": ("toxicity", [0.5, 0.5]),
    "pseudonymize": ("doc_id", [0, 1]),
    "licenses": ("containment", [1, 1]),
    "chats {table}": ("doc_id", [0, 1]),
    "search {table} --k 1": ("score", [65536, 65536]),
    "pack {vocabulary} --tokens 64": ("sequence_id", [0]),
}


@pytest.mark.parametrize("command", COMMAND_CASES)
def test_command_writes_expected_output(spark, tmp_path, monkeypatch, command):
    monkeypatch.setenv(KEY_ENV_VAR, "made up for the test")
    input_path = str(tmp_path / "table.parquet")
    output_path = str(tmp_path / "output")
    data_columns = {
        "text": [SAMPLE_TEXT] * 2,
        "openings": [TURN_STARTS] * 2,
        "embedding": [[1.0]] * 2,
    }
    pq.write_table(
        pa.table(dict.fromkeys(["doc_id", "item_id", "vec_id"], [0, 1]) | data_columns),
        input_path,
    )
    vocab_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

    name, *options = (
        arg.format(table=input_path, vocabulary=vocab_path) for arg in command.split()
    )
    main([name, input_path, output_path, *options])
    column, expected = COMMAND_CASES[command]
    assert sorted(pq.read_table(output_path)[column].to_pylist()) == expected


def test_search_command_reads_persisted_index(spark, tmp_path):
    input_path, index_path, output_path = (
        str(tmp_path / name) for name in ("table.parquet", "index", "output")
    )
    pq.write_table(
        pa.table({"vec_id": [0, 1, 2], "embedding": [[1.0], [2.0], [3.0]]}), input_path
    )
    main(["index", input_path, index_path])
    main(["search", index_path, output_path, input_path, "--indexed", "--k", "1"])
    assert pq.read_table(output_path).sort_by("query_id")["vec_id"].to_pylist() == [
        2,
        2,
        1,
    ]
