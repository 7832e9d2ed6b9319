"""Run test files in parallel processes. Small Spark jobs mostly wait, so a single process leaves cores idle."""

import multiprocessing
import queue
from contextlib import suppress
from itertools import chain, groupby, pairwise

from _pytest.runner import runtestprotocol


def run_files_in_parallel(session, n_workers):
    """Run the collected tests in workers that pull files from a queue, and report results in the parent process."""
    config = session.config
    mp_context = multiprocessing.get_context("fork")
    tests_by_file = [
        list(tests) for _, tests in groupby(session.items, lambda test: test.path)
    ]
    file_queue = mp_context.SimpleQueue()
    report_queue = mp_context.Queue()
    for file_index in [
        *sorted(
            range(len(tests_by_file)),
            key=lambda file_index: -len(tests_by_file[file_index]),
        ),
        *[None] * n_workers,
    ]:
        file_queue.put(file_index)

    def run_worker():
        tests = (
            test
            for file_index in iter(file_queue.get, None)
            for test in tests_by_file[file_index]
        )
        for test, next_test in pairwise(chain(tests, [None])):
            for report in runtestprotocol(test, log=False, nextitem=next_test):
                report_queue.put(
                    config.hook.pytest_report_to_serializable(
                        config=config, report=report
                    )
                )

    config._tmp_path_factory.getbasetemp()
    workers = [
        mp_context.Process(target=run_worker, daemon=True) for _ in range(n_workers)
    ]
    n_finished = 0
    for worker in workers:
        worker.start()
    while any(worker.is_alive() for worker in workers) or not report_queue.empty():
        with suppress(queue.Empty):
            report = config.hook.pytest_report_from_serializable(
                config=config, data=report_queue.get(timeout=0.5)
            )
            config.hook.pytest_runtest_logreport(report=report)
            n_finished += report.when == "teardown"
        if session.shouldfail:
            raise session.Failed(session.shouldfail)
    if n_finished != len(session.items):
        raise session.Failed(
            f"Only {n_finished} of {len(session.items)} tests ran; a process died"
        )
