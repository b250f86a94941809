"""The command line lists datasets and runs one into an output folder."""

from __future__ import annotations

import os

from payrecon.__main__ import main


def test_list_names_every_dataset(capsys):
    main(["list"])
    names = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"run_reconciliation", "seller_reconciliation", "streaming_ledger_build", "streaming_seller_alerts"} <= names


def test_run_writes_the_dataset(spark, data_root, scratch):
    out = os.path.join(scratch, "recon")
    main(["run", "amount_at_risk", "--data", os.path.join(data_root, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 1
