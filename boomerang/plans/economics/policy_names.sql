SELECT unnest(['call', 'hold', 'hold_call', 'call_non_members', 'hold_non_members']) AS policy,
    unnest(range(5)) AS policy_no
