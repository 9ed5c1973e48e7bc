"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil

from gaugeworks import jobs
from gaugeworks.jobs.support import Job

_HELPER_MODULES = ("catalogue", "support", "inputs")


def all_jobs() -> dict[str, Job]:
    """Return jobs by name: public functions in job modules whose first parameters are ``spark`` and ``tables``."""
    jobs_by_name = {}
    for module_info in pkgutil.walk_packages(jobs.__path__, f"{jobs.__name__}."):
        if module_info.name.endswith(_HELPER_MODULES):
            continue
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            has_job_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "tables",
            ]
            if (
                has_job_signature
                and function.__module__ == module_info.name
                and not name.startswith("_")
            ):
                jobs_by_name[name] = function
    return jobs_by_name
