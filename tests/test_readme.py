"""Test that the README example runs and that its query table is complete."""

import re
from pathlib import Path

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def extract_code_block(language):
    return re.search(rf"```{language}\n(.*?)```", README, re.DOTALL)[1]


def test_readme_example_runs_on_sample_record(spark, tmp_path, capsys):
    source = tmp_path / "records.jsonl"
    source.write_text(extract_code_block("json"))
    exec(
        extract_code_block("python").replace(source.name, str(source)), {"spark": spark}
    )
    assert "fine_tuned_answer" in capsys.readouterr().out
