"""Reports on editorial workflow, readership and security compliance.

When given ``warehouse_dir``, a report reads the fact tables published there. Otherwise, it
derives the same facts from the source exports as part of its own query plan.
"""
