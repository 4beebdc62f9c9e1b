"""The command line lists jobs and passes options through."""

import os

from growthkit import __main__ as cli
from growthkit.jobs import JOBS


def test_list(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in ("platform_users", "daily_report", "registrations_stream"))


def test_every_job_is_documented():
    assert all((fn.__doc__ or "").strip() for fn in JOBS.values())


def test_run_passes_options(spark, data_dir, capsys, monkeypatch):
    seen = {}

    def fake(spark_, folder, **kw):
        seen.update(kw, folder=folder)
        return spark_.range(1)

    monkeypatch.setitem(JOBS, "daily_registrations", fake)
    monkeypatch.setattr(cli, "build_session", lambda master=None: spark)
    folder = os.path.join(data_dir, "sf0.001")
    assert cli.main(["run", "daily_registrations", "--tables", folder, "--as-of", "2024-01-31",
                     "--strict", "false"]) == 0
    assert seen == {"as_of": "2024-01-31", "strict": False, "folder": folder}
