"""Text corpus preprocessing for language model training.

Operators read ``doc_id``, ``text`` and any additional columns listed in their docstrings. Other
columns never affect the result, regardless of their names. Null text is treated as an empty
string, and text is never truncated. No other part of the library depends on this package.
"""

from gaugeway.plans.tasks import register_pickle_by_value

# Tasks also call shared helpers outside this package, so pickle the whole library by value to
# ship the code they use to the executors.
register_pickle_by_value("gaugeway")
