"""Shipping this package's Python code to executors together with the tasks that run it.

Only two steps run Python on executors: the any-tag XML parser and the service fetch.
Their functions are pickled by value, so executors need no installed copy of the
package; on a cluster where it is installed this costs a few kilobytes per task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(*module_names: str) -> None:
    """Pickle the named modules (packages include their submodules) by value in every
    Python task built afterwards."""
    for name in module_names:
        module = sys.modules.get(name)
        if module is not None:
            cloudpickle.register_pickle_by_value(module)
