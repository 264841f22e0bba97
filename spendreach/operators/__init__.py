"""DataFrame transformations.

Every operator processes all vehicles in one query plan and follows the same conventions: empty
strings are treated as missing, other strings are compared exactly, duplicate actions are all
counted, and a sum over no rows is 0.
"""
