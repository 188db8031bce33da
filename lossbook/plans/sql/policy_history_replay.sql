select * from policy_snapshot
