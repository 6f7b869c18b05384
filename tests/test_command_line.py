import pytest

from rowcraft.__main__ import parsed


@pytest.mark.parametrize("line", [["rating_histogram", "d", "--k", "3"], ["none", "d"]])
def test_wrong_command_lines_end_before_spark_starts(line):
    with pytest.raises(SystemExit):
        parsed(line)
