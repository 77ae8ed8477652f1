"""The command line runs a report job and writes it where asked."""

from __future__ import annotations

from razao.__main__ import main
from razao.operators.routing import eligible_terminals
from razao.plans import routing
from razao.sources.ledger_store import read_ledger
from razao.sources.tables import load_inputs
from tests.conftest import data_dir


def test_report_command_writes_the_job_result(spark, tmp_path):
    folder = data_dir("sf0.001")
    out = str(tmp_path / "tenants")
    main(["report", "select_tenants", folder, "--out", out])
    got = sorted(r.datname for r in spark.read.parquet(out).collect())
    want = sorted(r.datname for r in routing.select_tenants(spark, folder).collect())
    assert got == want and got


def test_one_company_is_synchronised_and_repaired(spark, tmp_path, capsys):
    folder, out = data_dir("odd"), str(tmp_path / "one")
    inputs = load_inputs(spark, folder)
    terminal = (eligible_terminals(inputs.tenants, inputs.empresa, inputs.configcaixa)
                .where("serial IS NOT NULL").orderBy("tenant", "serial").first())
    main(["company", folder, terminal.tenant, terminal.serial, out])
    assert {r.tenant for r in read_ledger(spark, f"{out}/ledger").headers.collect()} <= {terminal.tenant}
    main(["repair", "taxes", out, folder])
    assert "added or changed: 0" in capsys.readouterr().out
