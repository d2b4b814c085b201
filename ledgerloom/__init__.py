"""ledgerloom: loan-portfolio and customer-servicing analytics on Spark.

Month-end panel operators, event attribution, rule tables, a business
calendar and a set of parameterised servicing reports, all written as
DataFrame transformations that run inside Catalyst with native expressions.
"""

from ledgerloom.session import get_session

__all__ = ["get_session"]
