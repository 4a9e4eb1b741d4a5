-- uses: reckoned_steps
SELECT journey_id, step_no, device_id, timestamp FROM reckoned_steps
