"""The analyses: each takes the log table as a DataFrame and returns a DataFrame.

Inputs are the stored log table including the all-NULL rows of rejected
lines; every analysis drops those first. Nothing here collects to the driver:
results stay lazy and callers decide whether to show, write or collect them.
To reproduce a single-day view, filter first, e.g.
``top_root_hosts_by_hour(logs.filter(on_day("Jan", 12)))``.
"""
