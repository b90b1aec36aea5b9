"""Bulk jobs: apply whole tables of requests and return new tables.

A job never changes its inputs. It returns a ``JobResult`` with the new
versions of the tables it changes, one outcome per request (accepted or the
reason of the first failed rule) and the rejected requests for quarantine. The
result equals applying the requests one at a time in ``request_id`` order; the
caller writes it to a new path.
"""
