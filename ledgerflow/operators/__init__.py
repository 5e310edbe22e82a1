"""DataFrame operators of the sales pipeline.

Every operator takes and returns DataFrames (plus plain parameters); none
collects data to the driver except the window capture, which reads three
bounds, and the suite verdicts.
"""
