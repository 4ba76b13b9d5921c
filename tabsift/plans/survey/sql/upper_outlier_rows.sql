SELECT respondent, age, gender, yearscode, upper_fence FROM {{fenced_ages}} WHERE age >= upper_fence
