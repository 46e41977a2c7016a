"""The study's jobs.

Every public function here takes a session and the location of the tables, composes operators,
and returns a DataFrame. Jobs that store something take an ``output`` folder; without one they
write to a new folder under the cluster's shared scratch folder.
"""
