"""Reports for a sports club.

Input tables:

* facilities: ``facid``, ``name``, ``membercost``, ``guestcost``, ``monthlymaintenance``
* members: ``memid``, ``member_name``, ``joined_at``
* bookings: ``facid``, ``memid``, ``starttime``, ``slots``
"""
