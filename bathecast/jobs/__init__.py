"""Jobs that validate their input, run a plan and write the result to the warehouse.

Each write is atomic and each job is idempotent, so an interrupted job can be recovered by
rerunning it.
"""
