"""Lookup of job functions by query name, for the tests."""

from tenderlog.plans import analytics, audits, contracts, discovery, graphs, models, reviews, stage_one, stage_three, stage_two, study

MODULES = [stage_one, stage_two, stage_three, audits, analytics, graphs, models, reviews, discovery, contracts, study]


def job(name):
    for m in MODULES:
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
