-- uses: judged_calls
SELECT call_id, run_name, nct_id, reason, offender AS field FROM judged_calls WHERE NOT valid
