"""The company lookup seed: ids stay text, quoting is undone, repeats are kept."""

import os

from trackside.sources.seed import load_seed


def test_seed_keeps_text_exactly(spark, scratch):
    folder = scratch.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "operating_companies.csv")
    # Made-up lookup rows with the quoting a hand-edited seed file has.
    with open(path, "w", newline="") as f:
        f.write(
            'toc_id,company_name\r\n'
            '"06",Alpha Trains\r\n'
            '88,"Gamma, Delta & Co"\r\n'
            '88,"The ""Blue"" Line"\r\n'
            '20,Beta Rail \r\n'
            '45,Côte Éclair\r\n'
        )
    rows = sorted(tuple(r) for r in load_seed(spark, path).collect())
    assert rows == [
        ("06", "Alpha Trains"),
        ("20", "Beta Rail "),
        ("45", "Côte Éclair"),
        ("88", "Gamma, Delta & Co"),
        ("88", 'The "Blue" Line'),
    ]
