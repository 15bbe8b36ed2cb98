from roadstats.__main__ import available_jobs, main


def test_every_job_module_is_listed():
    jobs = available_jobs()
    for name in ("clean_violations", "core_reports", "dashboard_tables", "images_to_violations", "resent_violations"):
        assert name in jobs


def test_list_prints_jobs(capsys):
    assert main(["--list"]) == 0
    assert "hotspots" in capsys.readouterr().out.split()
