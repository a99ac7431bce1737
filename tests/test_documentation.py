"""Smoke tests for the Python examples in the documentation."""

import re
from pathlib import Path

import pytest

REPO_ROOT = Path(__file__).parents[1]


@pytest.mark.parametrize("page", ["README.md", "docs/jobs.md"])
def test_python_examples_run(spark, messy_dir, tmp_path, page):
    code = "".join(
        re.findall(
            r"```python\n(.*?)```", (REPO_ROOT / page).read_text("utf-8"), re.DOTALL
        )
    )
    assert code
    exec(
        code.replace('"tables"', repr(messy_dir)).replace('"out/', f'"{tmp_path}/'), {}
    )
