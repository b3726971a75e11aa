"""Sequential, pure-Python reference implementations of the jobs. They share no code with the library."""

import inspect

from tests.brute_force import billing, logs, records, staging, trail

JOBS = {
    name: member
    for module in (records, staging, trail, logs, billing)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def expected_rows(job, tables):
    """Return a job's expected rows from its reference implementation, falling back to its SQL."""
    return list(JOBS[job](tables)) if job in JOBS else tables.sql_result(job)
