"""Maintenance jobs that rewrite the stored tables: learner merges, learner purges and file compaction."""
