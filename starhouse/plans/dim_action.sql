SELECT row_number() OVER (ORDER BY action_key) AS action_sk, * FROM logged_actions
