"""``DataFrame -> DataFrame`` operators of the audit.  They never collect or print."""
