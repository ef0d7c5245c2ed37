"""ledgerlab: transaction reporting, labelling and review as Spark DataFrame jobs.

The library works on bank transaction lines that upstream rules have labelled
with a spending category.  It covers three workflows:

* reporting: monthly spend per category and the data-quality reports around it;
* training: reproducible, tokenized train/test examples and an MLlib text
  classifier trained epoch by epoch with checkpoints;
* relabelling: scoring the lines the rules left as ``'Other'``, a review queue
  and the merge of reviewers' decisions back into the transaction table.

Every operator is a plain function from DataFrame to DataFrame (or Column to
Column); the ``plans`` package binds them to the stored tables as jobs.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers (pandas UDFs, batch mappers) are
# shipped with their code, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["constants", "session"]
