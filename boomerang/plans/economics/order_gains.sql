-- What each order gains under each policy that covers it, if it is flagged.
WITH gains AS (
    SELECT score, returned, shield_member, 700 / count(*) OVER () AS per_month,
        0.35e0 * 1150 * returned - 45 AS "call",
        0.12e0 * (1150 * returned - 0.15 * order_value_inr * (1 - returned)) AS "hold",
        "hold" + 0.88e0 * 0.35 * 1150 * returned - 45 AS hold_call,
        if(shield_member = 'N', "call", NULL) AS call_non_members,
        if(shield_member = 'N', "hold", NULL) AS hold_non_members
    FROM past_scores
)
UNPIVOT gains ON COLUMNS('call|hold') INTO NAME policy VALUE gain
