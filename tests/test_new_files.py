"""Regular publishing runs over a landing folder that keeps its old files."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from jobpulse.plans import publish_new
from jobpulse.plans.publish_new import publish_new_files
from jobpulse.sources.topics import Topic, read_topic

MONDAY = dt.date(2026, 12, 7)


@pytest.fixture()
def job(spark, scratch_dir):
    """Land files by name and text, run the job, and read what it has sent and noted."""

    class Job:
        raw = Topic(path=os.path.join(scratch_dir, "raw"))

        def land(self, name: str, text: str) -> None:
            path = os.path.join(scratch_dir, "landing", name)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w") as out:
                out.write(text)

        def run(self, week: int = 0) -> dict[str, tuple[int, int]]:
            day = MONDAY + dt.timedelta(weeks=week)
            handled = publish_new_files(spark, os.path.join(scratch_dir, "landing"), self.raw, os.path.join(scratch_dir, "log"), day, 0)
            return {r.file_path: ((r.run_date - MONDAY).days // 7, r.messages) for r in handled.collect()}

        def sent(self) -> list[str]:
            return sorted(bytes(r.msg_key).decode() for r in read_topic(spark, self.raw).collect())

    return Job()


def test_each_run_sends_new_files_only(job):
    job.land("c1/jobs_001.csv", "list_id,subject\n1,a\n2,b\n")
    job.land("c1/jobs_002.csv", "")
    job.land("c1/notes.csv", "list_id\n9\n")
    first = {"c1/jobs_001.csv": (0, 2), "c1/jobs_002.csv": (0, 0)}
    assert job.run() == first
    assert job.run(1) == first
    job.land("c1/jobs_001 (1).csv", "list_id,subject\n1,a\n2,b\n")
    job.land("c2/jobs_[1].csv", "subject,list_id\nc,3\n")
    job.land("c2/jobs_002.csv", 'list_id,subject\n4,"cut off')
    assert job.run(2) == first | {"c1/jobs_001 (1).csv": (2, 2), "c2/jobs_[1].csv": (2, 1), "c2/jobs_002.csv": (2, 0)}
    assert job.sent() == ["1", "1", "2", "2", "3"]


@pytest.mark.parametrize("sent_before_it_stopped", [True, False])
def test_a_run_that_was_cut_off_is_finished_first(job, monkeypatch, sent_before_it_stopped):
    append = publish_new.append_batch

    def stop(*args):
        if sent_before_it_stopped:
            append(*args)
        raise ConnectionError

    job.land("c1/jobs_001.csv", "list_id\n1\n")
    monkeypatch.setattr(publish_new, "append_batch", stop)
    with pytest.raises(ConnectionError):
        job.run()
    monkeypatch.setattr(publish_new, "append_batch", append)
    job.land("c1/jobs_002.csv", "list_id\n2\n")
    assert job.run(1) == {"c1/jobs_001.csv": (0, 1), "c1/jobs_002.csv": (1, 1)}
    assert job.sent() == ["1", "2"]
