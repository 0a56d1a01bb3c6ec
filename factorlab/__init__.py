"""factorlab: factorial-experiment and usability-survey analytics on Spark.

The library cleans exercise-session logs and System Usability Scale (SUS)
questionnaires of a 2x2x2 between-subjects study, scores the survey, and
computes the per-cell, per-factor, per-exercise and per-participant tables
behind the study's charts.  It also hands out exercise variants to arriving
participants in balanced permuted blocks.

Every operator takes and returns Spark DataFrames built from built-in
expressions, so Catalyst plans the work and it scales with the cluster.
"""

from factorlab.design import DEFAULT_DESIGN, DEFAULT_SCALE, Design, Scale

__all__ = ["DEFAULT_DESIGN", "DEFAULT_SCALE", "Design", "Scale"]
