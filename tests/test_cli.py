"""The command line runs jobs in the current session."""

from lakeflowkit.__main__ import main


def test_median_and_word_search(spark, sf001, scratch, capsys):
    assert main(["median", "--tables", sf001]) == 0
    with open(f"{scratch}/a.txt", "w") as f:
        f.write("select a\nnothing\n")  # made-up text file
    assert main(["word-search", scratch, "--term", "select"]) == 0
    out = capsys.readouterr().out
    assert "median age:" in out and "1 matching lines" in out
